SELECT block, votes_count, coalesce(label, block) AS bloc_label, colour,
    row_number() OVER (ORDER BY votes_count DESC, block)::INTEGER AS place
FROM (SELECT block, sum(votes)::BIGINT AS votes_count FROM candidate_counts GROUP BY ALL)
LEFT JOIN block_styles USING (block)
