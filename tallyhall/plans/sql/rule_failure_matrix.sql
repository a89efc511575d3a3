SELECT signature_ok IS NOT TRUE AS bad_signature,
    coalesce(vote_id, '') = '' AS missing_id,
    listed.candidate_id IS NULL AS unknown_candidate,
    count(*) AS votes,
    count(*) / (SELECT count(*) FROM votes) AS share,
    error_reason
FROM classified_votes LEFT JOIN last_candidates AS listed USING (candidate_id)
GROUP BY bad_signature, missing_id, unknown_candidate, error_reason
