SELECT row_number() OVER (ORDER BY msg_time, partition_no, msg_offset)::INTEGER AS seq_no,
    partition_no, msg_offset, msg_time AT TIME ZONE 'UTC' AS msg_time, msg_value
FROM update_objects
WHERE for_department AND doc IS NOT NULL
QUALIFY seq_no <= 10
