WITH ${catalog}
SELECT md5(game_id::VARCHAR) AS game_key, lookup_id AS platform_id FROM links WHERE entity = 'platforms'
