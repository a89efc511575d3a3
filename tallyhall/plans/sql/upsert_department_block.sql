WITH sent AS (
    SELECT area_code AS department_code, choice AS block, votes_count FROM winning_updates WHERE for_department
)
SELECT department_code, block,
    coalesce(sent.votes_count, stored.votes_count) AS votes_count,
    stored.votes_count AS old_count,
    CASE WHEN sent.block IS NULL THEN 'kept' WHEN stored.block IS NULL THEN 'inserted' ELSE 'replaced' END
        AS outcome
FROM stored_department_block AS stored FULL JOIN sent USING (department_code, block)
