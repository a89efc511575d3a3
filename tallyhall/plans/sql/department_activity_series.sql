WITH scores AS (
    SELECT code_departement AS department_code,
        date_diff('minute', TIMESTAMP '2026-05-10 06:00:00', ts) AS minute_no, sum(votes) AS score
    FROM city_counts JOIN last_communes USING (city_code)
    WHERE code_departement <> '' AND minute_no BETWEEN 0 AND 839
    GROUP BY ALL
),
grid AS (
    SELECT department_code, unnest(range(840)) AS minute_no FROM (SELECT DISTINCT department_code FROM scores)
)
SELECT department_code,
    TIMESTAMP '2026-05-10 06:00:00' + to_minutes(minute_no) AS minute_start,
    coalesce(score, 0)::BIGINT AS votes,
    avg(coalesce(score, 0)) OVER (in_order ROWS 14 PRECEDING) AS moving_average,
    (minute_no - max(if(score <> 0, minute_no, -1)) OVER in_order)::INTEGER AS silent_minutes
FROM grid LEFT JOIN scores USING (department_code, minute_no)
WINDOW in_order AS (PARTITION BY department_code ORDER BY minute_no)
