WITH ${ingested}
SELECT lookup_id AS tag_id, name, slug, games_count, image_background, language, games
FROM entries WHERE entity = 'tags'
