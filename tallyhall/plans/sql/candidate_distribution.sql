SELECT row_number() OVER (ORDER BY city_code, minute_bucket DESC)::INTEGER AS place, *
FROM stored_candidate_city
WHERE candidate_id = 'C01'
QUALIFY place <= 50
