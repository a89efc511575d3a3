WITH counted AS (
    SELECT doc ->> 'department_code' AS department_code,
        if((doc ->> 'candidate_block') = '', 'autre', doc ->> 'candidate_block') AS block,
        count(*) AS votes_count
    FROM valid_messages
    WHERE department_code <> '' AND block IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(votes_count) OVER (PARTITION BY department_code))::BIGINT AS total_dept,
    votes_count / total_dept AS share
FROM counted
QUALIFY row_number() OVER (PARTITION BY department_code ORDER BY votes_count DESC, block) = 1
