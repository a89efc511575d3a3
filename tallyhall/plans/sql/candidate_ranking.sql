SELECT *, row_number() OVER (ORDER BY votes_count DESC, candidate_id)::INTEGER AS place
FROM (
    SELECT candidate_id, candidate_name, sum(votes)::BIGINT AS votes_count FROM candidate_counts GROUP BY ALL
)
