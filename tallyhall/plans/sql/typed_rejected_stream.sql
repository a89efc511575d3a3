SELECT partition_no, msg_offset,
    doc ->> 'vote_id' AS vote_id,
    doc ->> 'election_id' AS election_id,
    doc ->> 'event_time' AS event_time,
    doc ->> 'city_code' AS city_code,
    doc ->> 'polling_station_id' AS polling_station_id,
    doc ->> 'candidate_id' AS candidate_id,
    doc ->> 'channel' AS channel,
    CASE (doc -> 'signature_ok')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS signature_ok,
    doc ->> 'voter_hash' AS voter_hash,
    doc ->> 'ingestion_ts' AS ingestion_ts,
    error_reason
FROM classified_messages
WHERE error_reason IS NOT NULL
