SELECT doc ->> 'candidate_id' AS candidate_id, count(*) AS total_votes
FROM valid_messages
GROUP BY ALL
