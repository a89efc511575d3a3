SELECT partition_no, msg_offset,
    doc ->> 'vote_id' AS vote_id,
    doc ->> 'election_id' AS election_id,
    doc ->> 'event_time' AS event_time,
    doc ->> 'city_code' AS city_code,
    doc ->> 'city_name' AS city_name,
    doc ->> 'department_code' AS department_code,
    doc ->> 'region_code' AS region_code,
    doc ->> 'polling_station_id' AS polling_station_id,
    doc ->> 'candidate_id' AS candidate_id,
    doc ->> 'candidate_name' AS candidate_name,
    doc ->> 'candidate_party' AS candidate_party,
    doc ->> 'candidate_block' AS candidate_block,
    doc ->> 'channel' AS channel,
    CASE (doc -> 'signature_ok')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS signature_ok,
    doc ->> 'voter_hash' AS voter_hash,
    doc ->> 'ingestion_ts' AS ingestion_ts
FROM valid_messages
