WITH fates AS (
    SELECT error_reason IS NULL AS is_valid,
        coalesce(doc ->> 'city_code', '') <> '' AS has_city,
        doc ->> 'department_code' AS department,
        doc ->> 'candidate_block' AS sent_block,
        CASE
            WHEN NOT is_valid THEN 'rejected'
            WHEN department IS NULL OR sent_block IS NULL THEN 'unmappable'
            WHEN department = '' THEN 'empty'
            ELSE 'mapped'
        END AS fate,
        if(sent_block = '', 'autre', sent_block) <> coalesce(political_block, 'autre') AS disagrees
    FROM classified_messages LEFT JOIN last_candidates ON candidate_id = (doc ->> 'candidate_id')
)
SELECT count(*) AS raw_messages,
    count(*) FILTER (NOT is_valid) AS rejected_votes,
    count(*) FILTER (is_valid) AS valid_votes,
    count(*) FILTER (is_valid AND NOT has_city) AS without_city,
    count(*) FILTER (is_valid AND has_city) AS in_city_tables,
    count(*) FILTER (fate = 'unmappable') AS unmappable,
    count(*) FILTER (fate = 'empty') AS empty_department,
    count(*) FILTER (fate = 'mapped') AS in_department_table,
    count(*) FILTER (fate = 'mapped' AND disagrees) AS block_disagreements
FROM fates
