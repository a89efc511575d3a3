SELECT * EXCLUDE (block, cast_at, received_at) FROM classified_votes
