WITH scores AS (
    SELECT department_code, date_trunc('minute', cast_at) AS minute_start,
        if(candidate_block = '', 'autre', candidate_block) AS block, count(*) AS score
    FROM valid_votes
    WHERE department_code <> '' AND candidate_block IS NOT NULL AND cast_at IS NOT NULL
    GROUP BY 1, 2, 3
),
standings AS (
    SELECT department_code, minute_start, block,
        sum(coalesce(score, 0)) OVER (PARTITION BY department_code, block ORDER BY minute_start) AS so_far
    FROM (SELECT DISTINCT department_code, minute_start FROM scores)
    JOIN (SELECT DISTINCT department_code, block FROM scores) USING (department_code)
    LEFT JOIN scores USING (department_code, minute_start, block)
),
leaders AS (
    SELECT * FROM standings
    QUALIFY row_number() OVER (PARTITION BY department_code, minute_start ORDER BY so_far DESC, block) = 1
)
SELECT department_code, minute_start, block,
    lag(block) OVER (PARTITION BY department_code ORDER BY minute_start) AS previous_block,
    so_far::BIGINT AS running_votes
FROM leaders
QUALIFY block IS DISTINCT FROM previous_block
