SELECT 'stored_city_minute' AS table_name,
    row_number() OVER (ORDER BY city_code, minute_bucket DESC, candidate_id)::INTEGER AS place,
    city_code AS key_1, minute_bucket AS key_2, candidate_id AS key_3, votes_count,
    count(*) OVER () AS row_count
FROM stored_city_minute
QUALIFY place <= 20
UNION ALL
SELECT 'stored_candidate_city',
    row_number() OVER (ORDER BY candidate_id, city_code, minute_bucket DESC)::INTEGER AS place,
    candidate_id, city_code, minute_bucket, votes_count, count(*) OVER ()
FROM stored_candidate_city
QUALIFY place <= 20
UNION ALL
SELECT 'stored_department_block',
    row_number() OVER (ORDER BY department_code, block)::INTEGER AS place,
    department_code, block, NULL, votes_count, count(*) OVER ()
FROM stored_department_block
QUALIFY place <= 20
