WITH objects AS (SELECT doc FROM classified_messages WHERE doc IS NOT NULL)
SELECT key AS field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(*) AS messages,
    count(*) / (SELECT count(*) FROM objects) AS share,
    key IN ('vote_id', 'election_id', 'event_time', 'city_code', 'city_name', 'department_code',
        'region_code', 'polling_station_id', 'candidate_id', 'candidate_name', 'candidate_party',
        'candidate_block', 'channel', 'signature_ok', 'voter_hash', 'ingestion_ts') AS declared
FROM objects, json_each(doc)
GROUP BY key, json_type
