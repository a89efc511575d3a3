WITH scores AS (
    SELECT ts, candidate_id, sum(votes) AS score FROM candidate_counts WHERE ts IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT ts, unnest((SELECT list(DISTINCT candidate_id) FROM scores)) AS candidate_id
    FROM (SELECT DISTINCT ts FROM scores)
),
race AS (
    SELECT ts, candidate_id, coalesce(score, 0)::BIGINT AS votes,
        (sum(votes) OVER (PARTITION BY candidate_id ORDER BY ts))::BIGINT AS running_votes
    FROM grid LEFT JOIN scores USING (ts, candidate_id)
)
SELECT *, running_votes / nullif(sum(running_votes) OVER (PARTITION BY ts), 0) AS running_share,
    row_number() OVER (PARTITION BY ts ORDER BY running_votes DESC, candidate_id)::INTEGER AS place
FROM race
