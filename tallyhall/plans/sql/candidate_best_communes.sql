SELECT candidate_id,
    row_number() OVER (PARTITION BY candidate_id ORDER BY votes DESC, city_code)::INTEGER AS place,
    city_code, coalesce(nom, city_code) AS commune, votes,
    votes / nullif(sum(votes) OVER (PARTITION BY city_code), 0) AS share
FROM (SELECT candidate_id, city_code, sum(votes)::BIGINT AS votes FROM candidate_counts GROUP BY ALL)
LEFT JOIN last_communes USING (city_code)
QUALIFY place <= 10
