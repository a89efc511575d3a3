WITH scanned AS (
    SELECT *, count(*) OVER (PARTITION BY partition_no, msg_key) AS key_messages,
        max(epoch_us(msg_time)) OVER (PARTITION BY partition_no ORDER BY msg_offset)
            - epoch_us(msg_time) AS behind
    FROM vote_log
)
SELECT partition_no, count(*) AS messages, count(DISTINCT msg_key) AS distinct_keys,
    first(msg_key ORDER BY key_messages DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
    max(key_messages) FILTER (msg_key IS NOT NULL) / count(*) AS top_share,
    count(*) FILTER (behind > 0) AS out_of_order,
    max(behind) // 1000 AS max_behind_ms
FROM scanned
GROUP BY partition_no
