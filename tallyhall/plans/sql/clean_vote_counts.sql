WITH sent AS (
    SELECT *,
        coalesce(doc ->> 'VOTES_IN_MINUTE', doc ->> 'votes_in_minute',
            doc ->> 'TOTAL_VOTES', doc ->> 'total_votes') AS raw,
        CASE
            WHEN regexp_full_match(raw, ' *[+-]?\d+(\.\d*)? *') THEN try_cast(split_part(raw, '.', 1) AS BIGINT)
            WHEN regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trunc(try_cast(raw AS DOUBLE)) AS BIGINT)
        END AS whole
    FROM update_objects
    WHERE doc IS NOT NULL
)
SELECT topic, partition_no, msg_offset, coalesce(whole, 0) AS votes_count,
    CASE WHEN raw IS NULL THEN 'missing' WHEN whole IS NULL THEN 'junk' ELSE 'numeric' END AS verdict
FROM sent
