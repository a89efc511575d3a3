WITH file_votes AS (
    SELECT doc ->> 'vote_id' AS vote_id, doc ->> 'candidate_id' AS candidate_id, doc ->> 'ingestion_ts' AS sent
    FROM classified_lines
    WHERE error_reason IS NULL
),
all_votes AS (
    SELECT vote_id, candidate_id, received_at, false AS from_file FROM valid_votes
    UNION ALL
    SELECT vote_id, candidate_id,
        if(regexp_full_match(sent, iso_instant), try_cast(sent AS TIMESTAMPTZ), NULL) AT TIME ZONE 'UTC', true
    FROM file_votes, formats
)
SELECT vote_id,
    first(candidate_id ORDER BY from_file, received_at NULLS LAST, candidate_id) AS candidate_id,
    CASE WHEN bool_and(from_file) THEN 'file' WHEN bool_or(from_file) THEN 'both' ELSE 'live' END AS origin,
    count(DISTINCT candidate_id) > 1 AS disputed
FROM all_votes
GROUP BY vote_id
