SELECT city_code, coalesce(nom, city_code) AS commune,
    candidate_id AS winner_id,
    score AS winner_votes,
    lead(candidate_id) OVER ranking AS runner_up_id,
    score - lead(score, 1, 0) OVER ranking AS margin,
    (sum(score) OVER (PARTITION BY city_code))::BIGINT AS total_votes,
    score / total_votes AS share
FROM (SELECT city_code, candidate_id, count(*) AS score FROM valid_votes WHERE city_code <> '' GROUP BY ALL)
LEFT JOIN last_communes USING (city_code)
WINDOW ranking AS (PARTITION BY city_code ORDER BY score DESC, candidate_id)
QUALIFY row_number() OVER ranking = 1
