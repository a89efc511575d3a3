WITH added AS (
    SELECT code_departement AS department_code, coalesce(political_block, 'autre') AS block, count(*) AS lines
    FROM classified_lines
    JOIN last_named_communes ON city_code = (doc ->> 'city_code')
    JOIN last_candidates ON candidate_id = (doc ->> 'candidate_id')
    WHERE error_reason IS NULL AND code_departement <> ''
    GROUP BY ALL
)
SELECT department_code, block,
    coalesce(stored.votes_count, 0) AS stored_votes,
    coalesce(lines, 0) AS added_votes,
    stored_votes + added_votes AS votes_count
FROM stored_department_block AS stored FULL JOIN added USING (department_code, block)
