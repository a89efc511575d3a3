SELECT * FROM ranked_communes WHERE place <= 10
