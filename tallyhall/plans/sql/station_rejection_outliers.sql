WITH stations AS (
    SELECT city_code, polling_station_id, count(*) AS total_votes, count(error_reason) AS rejected_votes,
        (SELECT count(error_reason) / count(*) FROM classified_votes) AS p
    FROM classified_votes
    WHERE city_code <> '' AND polling_station_id <> ''
    GROUP BY city_code, polling_station_id
)
SELECT * EXCLUDE (p),
    (rejected_votes - total_votes * p) / nullif(sqrt(total_votes * p * (1 - p)), 0) AS z_score,
    coalesce(total_votes >= 20 AND z_score > 3, false) AS flagged
FROM stations
