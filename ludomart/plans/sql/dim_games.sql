SELECT md5(game_id::VARCHAR) AS game_key, game_id, name AS game_name, slug AS game_slug, released, updated_at
FROM raw_games
