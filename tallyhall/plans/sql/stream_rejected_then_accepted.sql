SELECT reject.voter_hash, reject.received_at AS rejected_at, reject.error_reason,
    min(answer.received_at) AS accepted_at
FROM classified_votes AS reject
LEFT JOIN valid_votes AS answer
    ON answer.voter_hash = reject.voter_hash
    AND answer.received_at BETWEEN reject.received_at AND reject.received_at + INTERVAL 15 MINUTES
WHERE reject.error_reason IS NOT NULL AND reject.voter_hash <> '' AND reject.received_at IS NOT NULL
GROUP BY ALL
