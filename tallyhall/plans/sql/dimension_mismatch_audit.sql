WITH checks AS (
    SELECT
        unnest(['city_name', 'department_code', 'region_code',
            'candidate_name', 'candidate_party', 'candidate_block']) AS field_name,
        unnest([city_name, department_code, region_code,
            votes.candidate_name, candidate_party, candidate_block]) AS sent,
        unnest([nom, code_departement, code_region,
            last_candidates.candidate_name, party, political_block]) AS listed
    FROM votes LEFT JOIN last_communes USING (city_code) LEFT JOIN last_candidates USING (candidate_id)
)
SELECT field_name,
    CASE
        WHEN coalesce(listed, '') = '' THEN 'no_reference'
        WHEN coalesce(sent, '') = '' THEN 'missing'
        WHEN sent = listed THEN 'equal'
        ELSE 'different'
    END AS verdict,
    count(*) AS votes
FROM checks
GROUP BY ALL
