WITH ${catalog}
SELECT rating, ratings, ratings_count, reviews_text_count, playtime, metacritic,
    game_id, name AS game_name, slug AS game_slug, released, updated_at,
    platform.entry_name AS platform_name, genre.entry_name AS genre_name,
    store.entry_name AS store_name, store.domain, tag.entry_name AS tag_name
FROM games
LEFT JOIN (SELECT * FROM links WHERE entity = 'platforms') AS platform USING (game_id)
LEFT JOIN (SELECT * FROM links WHERE entity = 'genres') AS genre USING (game_id)
LEFT JOIN (SELECT * FROM links WHERE entity = 'stores') AS store USING (game_id)
LEFT JOIN (SELECT * FROM links WHERE entity = 'tags') AS tag USING (game_id)
