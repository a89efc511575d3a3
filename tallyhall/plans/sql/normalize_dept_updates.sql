SELECT partition_no, msg_offset, area_code AS department_code, choice AS block, votes_count
FROM decoded_updates
WHERE outcome = 'stored' AND for_department
