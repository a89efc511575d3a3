SELECT
    unnest(if(for_department, ['votes_by_department_block'],
        ['votes_by_city_minute', 'votes_by_candidate_city'])) AS table_name,
    area_code, minute_bucket, choice, votes_count
FROM winning_updates
