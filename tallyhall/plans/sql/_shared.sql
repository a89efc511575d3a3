WITH
last_candidates AS (
    SELECT candidate_id, candidate_name, party, political_block
    FROM candidates
    WHERE candidate_id <> ''
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY line_no DESC) = 1
),
last_communes AS (
    SELECT code AS city_code, nom, code_departement, code_region, population, centre.lon, centre.lat
    FROM communes
    WHERE code <> ''
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY entry_no DESC) = 1
),
last_named_communes AS (
    SELECT code AS city_code, nom, code_departement, code_region
    FROM communes
    WHERE code <> '' AND nom <> ''
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY entry_no DESC) = 1
),
formats AS (
    SELECT
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)' AS iso_instant,
        ['null', '""', '0', '-0', '0.0', '-0.0', 'false', '[]', '{}'] AS falsy
),

-- Typed votes with their reason for rejection and their two instants.
classified_votes AS (
    SELECT
        votes.*,
        CASE
            WHEN signature_ok IS NOT TRUE THEN 'INVALID_SIGNATURE'
            WHEN coalesce(vote_id, '') = '' THEN 'MISSING_VOTE_ID'
            WHEN listed.candidate_id IS NULL THEN 'UNKNOWN_CANDIDATE'
        END AS error_reason,
        coalesce(listed.political_block, 'autre') AS block,
        if(regexp_full_match(event_time, iso_instant), try_cast(event_time AS TIMESTAMPTZ), NULL)
            AT TIME ZONE 'UTC' AS cast_at,
        if(regexp_full_match(ingestion_ts, iso_instant), try_cast(ingestion_ts AS TIMESTAMPTZ), NULL)
            AT TIME ZONE 'UTC' AS received_at
    FROM votes LEFT JOIN last_candidates AS listed USING (candidate_id), formats
),
valid_votes AS (SELECT * FROM classified_votes WHERE error_reason IS NULL),

-- Every JSON vote text of the log and the files, with its object and its reason for rejection.
vote_objects AS (
    SELECT text, CASE
        WHEN NOT json_valid(text) THEN NULL
        WHEN json_type(text) = 'OBJECT' AND len(json_keys(text)) = list_unique(json_keys(text))
            THEN text::JSON
    END AS doc
    FROM (SELECT msg_value AS text FROM vote_log UNION SELECT line_text FROM vote_file_lines)
),
judged_objects AS (
    SELECT text, doc, CASE
        WHEN doc IS NULL THEN 'MALFORMED_PAYLOAD'
        WHEN (doc -> 'signature_ok')::VARCHAR IS DISTINCT FROM 'true' THEN 'INVALID_SIGNATURE'
        WHEN list_contains(falsy, coalesce((doc -> 'vote_id')::VARCHAR, 'null')) THEN 'MISSING_VOTE_ID'
        WHEN json_type(doc -> 'candidate_id') IS DISTINCT FROM 'VARCHAR'
            OR (doc ->> 'candidate_id') NOT IN (SELECT candidate_id FROM last_candidates)
            THEN 'UNKNOWN_CANDIDATE'
    END AS error_reason
    FROM vote_objects, formats
),
classified_messages AS (
    SELECT vote_log.*, doc, error_reason, epoch_us(msg_time) // 60000000 * 60000 AS sent_minute
    FROM vote_log JOIN judged_objects ON msg_value IS NOT DISTINCT FROM text
),
valid_messages AS (SELECT * FROM classified_messages WHERE error_reason IS NULL),
classified_lines AS (
    SELECT vote_file_lines.*, doc, error_reason
    FROM vote_file_lines JOIN judged_objects ON line_text = text
),

-- Changelog messages with their object, the first given alias of each value, and their outcome.
update_objects AS (
    SELECT *, topic = 'VOTE_COUNT_BY_DEPT_BLOCK' AS for_department, CASE
        WHEN NOT json_valid(msg_value) THEN NULL
        WHEN json_type(msg_value) = 'OBJECT'
            AND len(json_keys(msg_value)) = list_unique(json_keys(msg_value)) THEN msg_value::JSON
    END AS doc
    FROM count_updates
),
update_values AS (
    SELECT update_objects.*,
        -- A cast spells each unprintable byte as \xNN, and that must not count as digits.
        regexp_replace(msg_key::VARCHAR, '\\x[0-9A-F]{2}', '?', 'g') AS key_text,
        list_transform(
            if(for_department,
               [['DEPARTMENT_CODE_V', 'department_code_v', 'DEPARTMENT_CODE', 'department_code'],
                ['BLOCK_V', 'block_v', 'CANDIDATE_BLOCK', 'candidate_block'],
                ['TOTAL_VOTES', 'total_votes'],
                []],
               [['CITY_CODE_V', 'city_code_v', 'CITY_CODE', 'city_code'],
                ['CANDIDATE_ID_V', 'candidate_id_v', 'CANDIDATE_ID', 'candidate_id'],
                ['VOTES_IN_MINUTE', 'votes_in_minute'],
                ['WINDOWSTART', 'WINDOW_START', 'window_start']]),
            lambda aliases: list_filter(
                list_transform(aliases, lambda alias: json_extract(doc, alias)),
                lambda value: NOT list_contains(falsy, value::VARCHAR))[1]
        ) AS given
    FROM update_objects, formats
),
decoded_updates AS (
    SELECT topic, partition_no, msg_offset, for_department,
        coalesce(given[1] ->> '$',
            if(for_department, NULL, nullif(regexp_extract(key_text, '\d{5}'), ''))) AS area_code,
        coalesce(given[2] ->> '$',
            if(for_department, 'autre', nullif(regexp_extract(key_text, 'C\d+'), ''))) AS choice,
        coalesce(given[4] ->> '$', '') AS minute_bucket,
        CASE
            WHEN given[3] IS NULL THEN 0
            WHEN json_type(given[3]) = 'DOUBLE' THEN try_cast(trunc(given[3]::DOUBLE) AS BIGINT)
            WHEN regexp_full_match(given[3] ->> '$', ' *[+-]?\d+ *')
                THEN try_cast(given[3] ->> '$' AS BIGINT)
        END AS votes_count,
        given[1] IS NULL OR given[2] IS NULL AS recovered,
        CASE
            WHEN msg_value IS NULL THEN 'tombstone'
            WHEN doc IS NULL THEN 'malformed'
            WHEN votes_count IS NULL THEN 'bad_count'
            WHEN area_code IS NULL OR choice IS NULL THEN 'missing_key'
            ELSE 'stored'
        END AS outcome
    FROM update_values
),
winning_updates AS (
    SELECT * FROM decoded_updates
    WHERE outcome = 'stored'
    QUALIFY row_number() OVER (
        PARTITION BY for_department, area_code, minute_bucket, choice
        ORDER BY msg_offset DESC, partition_no DESC, topic DESC) = 1
),

-- The stored serving tables with null counts as 0, their minutes read and their candidates named.
bucket_instants AS (
    SELECT minute_bucket, CASE
        WHEN regexp_full_match(minute_bucket, '\d{1,13}') THEN epoch_ms(minute_bucket::BIGINT)
        WHEN regexp_full_match(minute_bucket, iso_instant)
            THEN try_cast(minute_bucket AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS ts
    FROM (
        SELECT minute_bucket FROM stored_city_minute UNION SELECT minute_bucket FROM stored_candidate_city
    ), formats
),
city_counts AS (
    SELECT city_code, minute_bucket, candidate_id, coalesce(votes_count, 0) AS votes, ts,
        coalesce(candidate_name, candidate_id) AS candidate_name,
        coalesce(party, candidate_id) AS party,
        coalesce(political_block, 'autre') AS block
    FROM stored_city_minute
    JOIN bucket_instants USING (minute_bucket)
    LEFT JOIN last_candidates USING (candidate_id)
),
candidate_counts AS (
    SELECT city_code, candidate_id, coalesce(votes_count, 0) AS votes, ts,
        coalesce(candidate_name, candidate_id) AS candidate_name,
        coalesce(party, candidate_id) AS party,
        coalesce(political_block, 'autre') AS block
    FROM stored_candidate_city
    JOIN bucket_instants USING (minute_bucket)
    LEFT JOIN last_candidates USING (candidate_id)
),
ranked_communes AS (
    SELECT city_code, coalesce(nom, city_code) AS commune, votes_count,
        row_number() OVER (ORDER BY votes_count DESC, city_code)::INTEGER AS place
    FROM (SELECT city_code, sum(votes)::BIGINT AS votes_count FROM city_counts GROUP BY ALL)
    LEFT JOIN last_communes USING (city_code)
),
department_leaders AS (
    SELECT department_code, block, coalesce(votes_count, 0) AS votes,
        (sum(votes) OVER (PARTITION BY department_code))::BIGINT AS total_dept,
        votes / if(total_dept = 0, 1, total_dept) AS share
    FROM stored_department_block
    QUALIFY row_number() OVER (PARTITION BY department_code ORDER BY votes DESC, block) = 1
),
block_styles (block, label, colour) AS (
    VALUES
        ('extreme_gauche', 'Extreme gauche', '#8B0000'),
        ('gauche', 'Gauche', '#E3001B'),
        ('centre', 'Centre', '#FF9900'),
        ('droite', 'Droite', '#003189'),
        ('droite_nationale', 'Droite nationale', '#0D2680'),
        ('autre', 'Autre', '#808080')
)
