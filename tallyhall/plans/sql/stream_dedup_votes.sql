SELECT doc ->> 'vote_id' AS vote_id, partition_no, msg_offset,
    doc ->> 'candidate_id' AS candidate_id,
    doc ->> 'city_code' AS city_code
FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY vote_id ORDER BY msg_time, partition_no, msg_offset) = 1
