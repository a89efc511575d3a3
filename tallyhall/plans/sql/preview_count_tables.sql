WITH keyed AS (
    SELECT 'vote_count_by_candidate' AS table_name, doc ->> 'candidate_id' AS key_1, NULL AS key_2,
        NULL AS minute
    FROM valid_messages
    UNION ALL
    SELECT 'vote_count_by_city_minute', doc ->> 'city_code', doc ->> 'candidate_id', sent_minute
    FROM valid_messages
    UNION ALL
    SELECT 'vote_count_by_dept_block', doc ->> 'department_code' AS department,
        doc ->> 'candidate_block' AS block, NULL
    FROM valid_messages
    WHERE department IS NOT NULL AND block IS NOT NULL
    UNION ALL
    SELECT 'rejected_by_reason', error_reason, NULL, NULL
    FROM classified_messages
    WHERE error_reason IS NOT NULL
)
SELECT table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY key_1 NULLS FIRST, key_2, minute)::INTEGER AS place,
    key_1, key_2, minute::VARCHAR AS key_3, votes_count,
    count(*) OVER (PARTITION BY table_name) AS row_count
FROM (SELECT *, count(*) AS votes_count FROM keyed GROUP BY ALL)
QUALIFY place <= 20
