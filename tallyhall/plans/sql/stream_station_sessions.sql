WITH gaps AS (
    SELECT city_code, polling_station_id, received_at,
        received_at > lag(received_at) OVER (PARTITION BY city_code, polling_station_id ORDER BY received_at)
            + INTERVAL 30 MINUTES AS after_gap
    FROM classified_votes
    WHERE city_code <> '' AND polling_station_id <> '' AND received_at IS NOT NULL
),
sessions AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY city_code, polling_station_id ORDER BY received_at) AS session_no
    FROM gaps
)
SELECT city_code, polling_station_id,
    min(received_at) AS first_seen, max(received_at) AS last_seen, count(*) AS votes
FROM sessions
GROUP BY city_code, polling_station_id, session_no
