SELECT coalesce(sum(votes), 0)::BIGINT AS total_valid,
    format('{:,}', total_valid) AS total_text,
    coalesce(first(candidate_id ORDER BY votes DESC, candidate_id), 'N/A') AS top_candidate_id,
    coalesce(first(candidate_name ORDER BY votes DESC, candidate_id), 'N/A') AS top_candidate_name
FROM (SELECT candidate_id, candidate_name, sum(votes) AS votes FROM candidate_counts GROUP BY ALL)
