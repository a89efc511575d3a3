WITH marked AS (
    SELECT candidate_id, coalesce(voter_hash, '') = ''
        OR row_number() OVER (PARTITION BY voter_hash ORDER BY cast_at NULLS LAST, candidate_id) = 1 AS kept
    FROM valid_votes
)
SELECT candidate_id, count(*) AS counted_votes,
    count(*) FILTER (kept) AS kept_votes,
    count(*) FILTER (NOT kept) AS removed_votes
FROM marked
GROUP BY candidate_id
