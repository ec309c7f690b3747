WITH ${catalog},
named AS (SELECT * FROM members WHERE entry_name IS NOT NULL)
SELECT game_id, name AS game_name, released, rating,
    coalesce(list(entry_name ORDER BY lookup_id) FILTER (entity = 'genres'), []) AS genre_names,
    coalesce(list(entry_name ORDER BY lookup_id) FILTER (entity = 'platforms'), []) AS platform_names,
    coalesce(list(entry_name ORDER BY lookup_id) FILTER (entity = 'stores'), []) AS store_names,
    coalesce(list(entry_name ORDER BY lookup_id) FILTER (entity = 'tags'), []) AS tag_names
FROM games LEFT JOIN named USING (game_id) GROUP BY ALL
