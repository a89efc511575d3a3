WITH served AS (
    SELECT
        unnest(if(for_department, ['votes_by_department_block'],
            ['votes_by_city_minute', 'votes_by_candidate_city'])) AS table_name,
        area_code, minute_bucket, choice, votes_count
    FROM winning_updates
),
keyed AS (SELECT *, if(table_name = 'votes_by_candidate_city', choice, area_code) AS first_key FROM served),
requests (table_name, first_key) AS (
    SELECT 'votes_by_city_minute', code FROM communes
    UNION SELECT 'votes_by_candidate_city', candidate_id FROM candidates
    UNION SELECT 'votes_by_department_block', code FROM department_shapes
),
matches AS (
    SELECT keyed.*, first_key AS request FROM keyed JOIN requests USING (table_name, first_key)
    UNION ALL SELECT *, '' FROM keyed
)
SELECT table_name, request,
    row_number() OVER (
        PARTITION BY table_name, request ORDER BY first_key, area_code, minute_bucket DESC, choice)::INTEGER AS place,
    area_code, minute_bucket, choice, votes_count,
    count(*) OVER (PARTITION BY table_name, request) AS matching_rows
FROM matches
QUALIFY if(request = '', place <= 20, place <= 50 OR table_name = 'votes_by_department_block')
