SELECT md5(game_id::VARCHAR) AS game_key, rating, ratings, ratings_count, reviews_text_count, playtime, metacritic
FROM raw_games
