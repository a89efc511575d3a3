WITH counted AS (
    SELECT department_code, if(candidate_block = '', 'autre', candidate_block) AS block, count(*) AS votes_count
    FROM valid_votes
    WHERE department_code <> '' AND candidate_block IS NOT NULL
    GROUP BY 1, 2
)
SELECT department_code, block, coalesce(label, block) AS bloc_label, votes_count,
    (sum(votes_count) OVER (PARTITION BY department_code))::BIGINT AS total_dept,
    votes_count / total_dept AS share
FROM counted LEFT JOIN block_styles USING (block)
QUALIFY row_number() OVER (PARTITION BY department_code ORDER BY votes_count DESC, block) = 1
