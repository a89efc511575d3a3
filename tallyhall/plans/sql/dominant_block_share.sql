SELECT department_code, block, coalesce(label, block) AS bloc_label, votes AS votes_count, total_dept, share
FROM department_leaders LEFT JOIN block_styles USING (block)
