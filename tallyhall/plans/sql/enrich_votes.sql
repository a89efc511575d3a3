SELECT votes.* REPLACE (
    coalesce(nom, '') AS city_name,
    coalesce(code_departement, '') AS department_code,
    coalesce(code_region, '') AS region_code,
    coalesce(last_candidates.candidate_name, '') AS candidate_name,
    coalesce(party, '') AS candidate_party,
    coalesce(political_block, 'autre') AS candidate_block)
FROM votes LEFT JOIN last_named_communes USING (city_code) LEFT JOIN last_candidates USING (candidate_id)
