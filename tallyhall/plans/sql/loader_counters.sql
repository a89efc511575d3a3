SELECT topic, outcome, count(*) AS messages,
    sum(CASE WHEN outcome <> 'stored' THEN 0 WHEN for_department THEN 1 ELSE 2 END)::BIGINT AS writes
FROM decoded_updates
GROUP BY ALL
