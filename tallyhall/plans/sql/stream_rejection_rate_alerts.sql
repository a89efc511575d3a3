WITH windowed AS (
    SELECT channel, error_reason,
        time_bucket(INTERVAL 5 MINUTES, received_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM classified_votes
    WHERE received_at IS NOT NULL
)
SELECT channel, window_start, count(*) AS total_votes, count(error_reason) AS rejected_votes,
    rejected_votes / total_votes AS rejection_rate,
    total_votes >= 20 AND 100 * rejected_votes > 16 * total_votes AS alert
FROM windowed
GROUP BY channel, window_start
