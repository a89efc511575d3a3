SELECT ['channel_hour', 'channel', 'hour', 'all'][grouping(channel, hour_start) + 1] AS level_name,
    channel, hour_start,
    count(*) FILTER (error_reason IS NULL) AS valid_votes,
    count(*) FILTER (error_reason = 'INVALID_SIGNATURE') AS invalid_signature,
    count(*) FILTER (error_reason = 'MISSING_VOTE_ID') AS missing_vote_id,
    count(*) FILTER (error_reason = 'UNKNOWN_CANDIDATE') AS unknown_candidate,
    count(error_reason) / count(*) AS rejection_rate
FROM (SELECT *, date_trunc('hour', cast_at) AS hour_start FROM classified_votes)
GROUP BY CUBE (channel, hour_start)
HAVING count(*) > 0
