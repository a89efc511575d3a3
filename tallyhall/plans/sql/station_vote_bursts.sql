WITH scores AS (
    SELECT city_code, polling_station_id, date_trunc('minute', cast_at) AS minute_start, candidate_id,
        count(*) AS candidate_votes
    FROM valid_votes
    WHERE city_code <> '' AND polling_station_id <> '' AND cast_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (sum(candidate_votes) OVER (PARTITION BY city_code, polling_station_id, minute_start))::BIGINT
        AS total_votes
FROM scores
QUALIFY total_votes >= 10 AND 5 * candidate_votes >= 4 * total_votes
