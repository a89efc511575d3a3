SELECT city_code, minute_bucket, candidate_id, votes AS votes_count, ts,
    strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ') AS ts_text,
    strftime(ts, '%H:%M UTC') AS minute_label,
    coalesce(nom, city_code) AS commune,
    candidate_name, party, block
FROM city_counts LEFT JOIN last_communes USING (city_code)
