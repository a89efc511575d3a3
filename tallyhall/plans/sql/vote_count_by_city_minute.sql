SELECT doc ->> 'city_code' AS city_code,
    doc ->> 'candidate_id' AS candidate_id,
    sent_minute AS window_start,
    sent_minute + 60000 AS window_end,
    count(*) AS votes_in_minute
FROM valid_messages
GROUP BY ALL
