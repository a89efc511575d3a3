SELECT party, votes_count, colour, row_number() OVER (ORDER BY votes_count DESC, party)::INTEGER AS place
FROM (SELECT party, sum(votes)::BIGINT AS votes_count FROM candidate_counts GROUP BY ALL)
LEFT JOIN party_colours USING (party)
