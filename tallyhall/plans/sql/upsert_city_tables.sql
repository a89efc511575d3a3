WITH stored AS (
    SELECT 'votes_by_city_minute' AS table_name, * FROM stored_city_minute
    UNION ALL BY NAME
    SELECT 'votes_by_candidate_city' AS table_name, * FROM stored_candidate_city
),
sent AS (
    SELECT unnest(['votes_by_city_minute', 'votes_by_candidate_city']) AS table_name,
        area_code AS city_code, minute_bucket, choice AS candidate_id, votes_count
    FROM winning_updates
    WHERE NOT for_department
)
SELECT table_name, city_code, minute_bucket, candidate_id,
    coalesce(sent.votes_count, stored.votes_count) AS votes_count,
    CASE
        WHEN sent.city_code IS NULL THEN 'kept'
        WHEN stored.city_code IS NULL THEN 'inserted'
        ELSE 'replaced'
    END AS outcome
FROM stored FULL JOIN sent USING (table_name, city_code, minute_bucket, candidate_id)
