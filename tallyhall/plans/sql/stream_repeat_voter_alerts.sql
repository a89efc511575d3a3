SELECT voter_hash, count(DISTINCT vote_id) AS ballots, count(DISTINCT nullif(city_code, '')) AS cities,
    min(cast_at) AS first_cast, max(cast_at) AS last_cast
FROM valid_votes
WHERE voter_hash <> ''
GROUP BY voter_hash
HAVING ballots > 1
