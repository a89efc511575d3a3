SELECT count(*) - count(error_reason) AS valid_votes,
    count(error_reason) AS rejected_votes,
    count(error_reason) / nullif(count(*), 0) AS rejection_rate
FROM classified_messages
