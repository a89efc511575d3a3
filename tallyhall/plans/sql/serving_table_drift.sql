SELECT city_code, minute_bucket, candidate_id,
    CASE
        WHEN by_candidate.city_code IS NULL THEN 'only_city_minute'
        WHEN by_city.city_code IS NULL THEN 'only_candidate_city'
        WHEN by_city.votes_count IS DISTINCT FROM by_candidate.votes_count THEN 'different_count'
    END AS problem,
    by_city.votes_count AS city_minute_count,
    by_candidate.votes_count AS candidate_city_count
FROM stored_city_minute AS by_city
FULL JOIN stored_candidate_city AS by_candidate USING (city_code, minute_bucket, candidate_id)
WHERE problem IS NOT NULL
