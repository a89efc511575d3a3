SELECT error_reason, count(*) AS rejected_count
FROM classified_messages
WHERE error_reason IS NOT NULL
GROUP BY ALL
