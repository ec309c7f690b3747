WITH ${ingested}
SELECT lookup_id AS genre_id, name, slug, games_count, image_background, games FROM entries WHERE entity = 'genres'
