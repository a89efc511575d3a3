WITH compared AS (
    SELECT vote_id, candidate_id, ingestion_ts,
        (election_id, event_time, city_code, city_name, department_code, region_code, polling_station_id,
            candidate_id, candidate_name, candidate_party, candidate_block, channel, voter_hash) AS content
    FROM valid_votes
)
SELECT vote_id, count(*) AS copies, count(DISTINCT candidate_id) AS candidates_named,
    CASE
        WHEN count(DISTINCT (content, ingestion_ts)) = 1 THEN 'exact'
        WHEN count(DISTINCT content) = 1 THEN 'resent'
        ELSE 'conflict'
    END AS kind
FROM compared
GROUP BY vote_id
HAVING count(*) > 1
