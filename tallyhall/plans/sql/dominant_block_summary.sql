SELECT department_code AS "Dept", coalesce(label, block) AS "Bloc dominant", votes AS "Votes"
FROM department_leaders LEFT JOIN block_styles USING (block)
