SELECT topic, partition_no, msg_offset, area_code AS city_code, minute_bucket, choice AS candidate_id,
    votes_count, recovered
FROM decoded_updates
WHERE outcome = 'stored' AND NOT for_department
