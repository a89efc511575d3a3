WITH totals AS (
    SELECT 'candidates' AS board, candidate_id AS item, count(*) AS votes FROM valid_votes GROUP BY item
    UNION ALL
    SELECT 'communes', city_code, count(*) FROM valid_votes WHERE city_code <> '' GROUP BY city_code
)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY votes DESC, item)::INTEGER AS place, item, votes
FROM totals
QUALIFY board = 'candidates' OR place <= 10
