SELECT ts, sum(votes)::BIGINT AS votes_count, strftime(ts, '%H:%M UTC') AS label,
    row_number() OVER (ORDER BY ts)::INTEGER AS place
FROM city_counts
WHERE ts IS NOT NULL
GROUP BY ts
