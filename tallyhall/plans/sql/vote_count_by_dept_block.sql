SELECT doc ->> 'department_code' AS department_code,
    doc ->> 'candidate_block' AS candidate_block,
    count(*) AS total_votes
FROM valid_messages
WHERE department_code IS NOT NULL AND candidate_block IS NOT NULL
GROUP BY ALL
