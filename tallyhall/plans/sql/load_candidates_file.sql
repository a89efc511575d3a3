SELECT candidate_id,
    coalesce(candidate_name, '') AS candidate_name,
    coalesce(party, '') AS party,
    coalesce(political_block, '') AS political_block
FROM last_candidates
