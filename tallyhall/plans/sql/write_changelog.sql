SELECT 'REJECTED_BY_REASON' AS topic,
    error_reason AS msg_key,
    '' AS key_suffix,
    json_object('ERROR_REASON_V', error_reason, 'REJECTED_COUNT', count(*))::VARCHAR AS msg_value
FROM classified_votes
WHERE error_reason IS NOT NULL
GROUP BY error_reason
UNION ALL
SELECT 'VOTE_COUNT_BY_CANDIDATE',
    candidate_id,
    '',
    json_object('CANDIDATE_ID_V', candidate_id, 'TOTAL_VOTES', count(*))::VARCHAR
FROM valid_votes
GROUP BY candidate_id
UNION ALL
SELECT 'VOTE_COUNT_BY_DEPT_BLOCK',
    json_object('DEPARTMENT_CODE', department_code, 'CANDIDATE_BLOCK', candidate_block)::VARCHAR,
    '',
    json_object('DEPARTMENT_CODE_V', department_code, 'BLOCK_V', candidate_block,
        'TOTAL_VOTES', count(*))::VARCHAR
FROM valid_votes
WHERE department_code IS NOT NULL AND candidate_block IS NOT NULL
GROUP BY department_code, candidate_block
UNION ALL
SELECT 'VOTE_COUNT_BY_CITY_MINUTE',
    json_object('CITY_CODE', city_code, 'CANDIDATE_ID', candidate_id)::VARCHAR,
    lpad(hex(opens), 16, '0'),
    json_object('CITY_CODE_V', city_code, 'CANDIDATE_ID_V', candidate_id, 'WINDOW_START', opens,
        'WINDOW_END', opens + 60000, 'VOTES_IN_MINUTE', count(*))::VARCHAR
FROM (SELECT *, epoch_ms(date_trunc('minute', cast_at)) AS opens FROM valid_votes)
WHERE city_code IS NOT NULL AND opens IS NOT NULL
GROUP BY city_code, candidate_id, opens
