WITH ${ingested}
SELECT lookup_id AS store_id, name, domain, slug, games_count, image_background, games
FROM entries WHERE entity = 'stores'
