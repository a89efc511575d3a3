SELECT panel, item, label, votes::BIGINT AS votes
FROM (
    SELECT 'total' AS panel, 'all' AS item, NULL AS label, coalesce(sum(votes), 0) AS votes
    FROM candidate_counts
    UNION ALL
    SELECT 'candidate', candidate_id, candidate_name, sum(votes) FROM candidate_counts GROUP BY 2, 3
    UNION ALL
    SELECT 'party', party, NULL, sum(votes) FROM candidate_counts GROUP BY party
    UNION ALL
    SELECT 'block', block, NULL, sum(votes) FROM candidate_counts GROUP BY block
    UNION ALL
    SELECT 'minute', (epoch_us(ts) // 1000)::VARCHAR, NULL, sum(votes)
    FROM city_counts
    WHERE ts IS NOT NULL
    GROUP BY 2
    UNION ALL
    SELECT 'commune', city_code, commune, votes_count FROM ranked_communes WHERE place <= 10
    UNION ALL
    SELECT 'map', department_code, block, votes FROM department_leaders
    UNION ALL
    SELECT 'map_fallback', city_code, commune, votes_count
    FROM ranked_communes
    WHERE place <= 15 AND NOT EXISTS (FROM stored_department_block)
)
WHERE EXISTS (FROM stored_city_minute) OR EXISTS (FROM stored_candidate_city)
