WITH timed AS (
    SELECT doc, sent_minute, doc ->> 'event_time' AS event_time,
        if(regexp_full_match(event_time, iso_instant), try_cast(event_time AS TIMESTAMPTZ), NULL) AS cast_at,
        epoch_ms(date_trunc('minute', cast_at AT TIME ZONE 'UTC')) AS cast_minute
    FROM valid_messages, formats
)
SELECT doc ->> 'city_code' AS city_code,
    doc ->> 'candidate_id' AS candidate_id,
    coalesce(cast_minute, sent_minute) AS window_start,
    count(*) AS votes_in_minute,
    count(*) FILTER (cast_minute IS NULL) AS fallback_votes,
    count(*) FILTER (cast_minute <> sent_minute) AS moved_votes
FROM timed
GROUP BY ALL
