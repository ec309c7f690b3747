-- The ids in the arrays of `games`, the links among them to `entries`, and each link once.
elements AS (
    SELECT game_id, entity, TRY_CAST(id AS BIGINT) AS lookup_id
    FROM (
        SELECT game_id, 'genres' AS entity, unnest(TRY_CAST(genres AS JSON) ->> '$[*].id') AS id FROM games
        UNION ALL SELECT game_id, 'platforms', unnest(TRY_CAST(platforms AS JSON) ->> '$[*].platform.id') FROM games
        UNION ALL SELECT game_id, 'stores', unnest(TRY_CAST(stores AS JSON) ->> '$[*].store.id') FROM games
        UNION ALL SELECT game_id, 'tags', unnest(TRY_CAST(tags AS JSON) ->> '$[*].id') FROM games
    )
    WHERE regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
),
links AS (SELECT elements.*, name AS entry_name, domain FROM elements JOIN entries USING (entity, lookup_id)),
members AS (SELECT DISTINCT * FROM links),
game_genres AS (SELECT game_id, lookup_id AS genre_id, entry_name AS genre_name FROM members WHERE entity = 'genres'),
game_tags AS (SELECT game_id, lookup_id AS tag_id, entry_name AS tag_name FROM members WHERE entity = 'tags'),
game_platforms AS (
    SELECT game_id, lookup_id AS platform_id, entry_name AS platform_name FROM members WHERE entity = 'platforms'
)
