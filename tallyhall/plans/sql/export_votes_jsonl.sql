SELECT * EXCLUDE (candidate_name, candidate_party, candidate_block) FROM votes
