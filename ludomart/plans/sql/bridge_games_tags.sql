WITH ${catalog}
SELECT md5(game_id::VARCHAR) AS game_key, lookup_id AS tag_id FROM links WHERE entity = 'tags'
