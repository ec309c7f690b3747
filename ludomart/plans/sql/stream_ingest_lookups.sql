WITH ${ingested}
SELECT entity, lookup_id, name, slug, games_count, image_background, domain, language FROM entries
