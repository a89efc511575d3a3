SELECT topic, partition_no, msg_offset, if(for_department, 'dept_block', 'city_minute') AS count_name,
    area_code, minute_bucket, choice, votes_count,
    lag(votes_count) OVER history AS previous_count,
    coalesce(max(votes_count) OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) >= previous_count, false)
        AS restored
FROM decoded_updates
WHERE outcome = 'stored'
WINDOW history AS (
    PARTITION BY for_department, area_code, minute_bucket, choice ORDER BY msg_offset, partition_no, topic)
QUALIFY votes_count < previous_count
