SELECT row_number() OVER (ORDER BY minute_bucket DESC, candidate_id)::INTEGER AS place, *
FROM stored_city_minute
WHERE city_code = '41007'
QUALIFY place <= 50
