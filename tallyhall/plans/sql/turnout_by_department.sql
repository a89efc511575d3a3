SELECT code_departement AS department_code,
    count(*) AS listed_communes,
    count(score) AS reporting_communes,
    sum(population)::BIGINT AS population,
    coalesce(sum(score), 0)::BIGINT AS valid_votes,
    coalesce(sum(score), 0) / sum(population) AS turnout
FROM last_communes
LEFT JOIN (SELECT city_code, count(*) AS score FROM valid_votes GROUP BY ALL) USING (city_code)
WHERE population > 0 AND code_departement <> ''
GROUP BY code_departement
