WITH placed AS (
    SELECT coalesce(code_region, '') AS region_code, coalesce(code_departement, '') AS department_code,
        city_code, block, votes
    FROM city_counts LEFT JOIN last_communes USING (city_code)
),
totals AS (
    SELECT
        CASE
            WHEN region_code IS NULL THEN 'nation'
            WHEN department_code IS NULL THEN 'region'
            WHEN city_code IS NULL THEN 'department'
            ELSE 'commune'
        END AS level_name,
        region_code, department_code, city_code, block, sum(votes)::BIGINT AS votes
    FROM placed
    GROUP BY block, ROLLUP (region_code, department_code, city_code)
)
SELECT *, votes / nullif(sum(votes) OVER (PARTITION BY region_code, department_code, city_code), 0) AS share
FROM totals
