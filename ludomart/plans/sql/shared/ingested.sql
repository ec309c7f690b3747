-- The games and lookup entries after all landed pages have been loaded.
${winners},
${typed_games},
${raw_entries},
games AS (SELECT * FROM typed_games UNION ALL SELECT * FROM raw_games ANTI JOIN typed_games USING (game_id)),
typed_entries AS (
    SELECT entity, id AS lookup_id,
        nullif(record ->> 'name', 'NaT') AS name,
        nullif(record ->> 'slug', 'NaT') AS slug,
        TRY_CAST(record ->> 'games_count' AS INT) AS games_count,
        nullif(record ->> 'image_background', 'NaT') AS image_background,
        list_transform([nullif(record ->> 'games', 'NaT')], ${spell_like_spark})[1] AS games,
        CASE WHEN entity = 'stores' THEN nullif(record ->> 'domain', 'NaT') END AS domain,
        CASE WHEN entity = 'tags' THEN nullif(record ->> 'language', 'NaT') END AS language
    FROM winners WHERE entity <> 'games'
),
entries AS (
    SELECT * FROM typed_entries
    UNION ALL BY NAME SELECT * FROM raw_entries ANTI JOIN typed_entries USING (entity, lookup_id)
)
