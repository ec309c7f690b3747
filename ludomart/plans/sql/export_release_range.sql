SELECT game_id, released::VARCHAR AS day_key, concat(released, ',', released) AS day_range, name, released, rating
FROM raw_games WHERE released BETWEEN '2024-01-01' AND '2024-12-31'
