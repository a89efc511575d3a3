SELECT row_number() OVER (ORDER BY block)::INTEGER AS place, *
FROM stored_department_block
WHERE department_code = '41'
