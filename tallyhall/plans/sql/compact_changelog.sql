SELECT topic, partition_no, msg_offset, msg_time AT TIME ZONE 'UTC' AS msg_time,
    hex(msg_key) AS key_hex, msg_value,
    if(msg_key IS NULL, 0, count(*) OVER same_key - 1) AS superseded
FROM update_objects
WHERE doc IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, partition_no, msg_key)
QUALIFY msg_key IS NULL OR msg_offset = max(msg_offset) OVER same_key
