WITH ${feed},
${raw_entries},
entries AS (SELECT * FROM raw_entries),
games AS (SELECT md5(game_id::VARCHAR) AS game_key, name AS game_name, slug AS game_slug, * FROM current_games),
${links},
linked AS (SELECT * FROM links JOIN games USING (game_id)),
dim_games AS (SELECT game_key, game_id, game_name, game_slug, released, updated_at FROM games),
dim_genres AS (SELECT genre_id, name AS genre_name FROM raw_genres),
dim_platforms AS (SELECT platform_id, name AS platform_name FROM raw_platforms),
dim_stores AS (SELECT store_id, name AS store_name, domain FROM raw_stores),
dim_tags AS (SELECT tag_id, name AS tag_name FROM raw_tags),
fact_games AS (SELECT game_key, rating, ratings, ratings_count, reviews_text_count, playtime, metacritic FROM games),
bridge_games_genres AS (SELECT game_key, lookup_id AS genre_id FROM linked WHERE entity = 'genres'),
bridge_games_platforms AS (SELECT game_key, lookup_id AS platform_id FROM linked WHERE entity = 'platforms'),
bridge_games_stores AS (SELECT game_key, lookup_id AS store_id FROM linked WHERE entity = 'stores'),
bridge_games_tags AS (SELECT game_key, lookup_id AS tag_id FROM linked WHERE entity = 'tags'),
report_games AS (
    SELECT fact_games.* EXCLUDE (game_key), dim_games.* EXCLUDE (game_key),
        platform.entry_name AS platform_name, genre.entry_name AS genre_name,
        store.entry_name AS store_name, store.domain, tag.entry_name AS tag_name
    FROM fact_games JOIN dim_games USING (game_key)
    LEFT JOIN (SELECT * FROM links WHERE entity = 'platforms') AS platform USING (game_id)
    LEFT JOIN (SELECT * FROM links WHERE entity = 'genres') AS genre USING (game_id)
    LEFT JOIN (SELECT * FROM links WHERE entity = 'stores') AS store USING (game_id)
    LEFT JOIN (SELECT * FROM links WHERE entity = 'tags') AS tag USING (game_id)
),
games_by_genre AS (
    SELECT lookup_id AS genre_id, entry_name AS genre_name, count(DISTINCT game_id) AS game_count,
        ${mean_rating} AS avg_genre_rating
    FROM linked WHERE entity = 'genres' GROUP BY ALL
),
tag_popularity AS (
    SELECT lookup_id AS tag_id, entry_name AS tag_name, count(*) AS tagged_game_count
    FROM links WHERE entity = 'tags' GROUP BY ALL
),
top_games_by_platform AS (
    SELECT entry_name AS platform_name, rank() OVER (PARTITION BY lookup_id ORDER BY rating DESC)::INT AS platform_rank,
        game_name, rating
    FROM linked WHERE entity = 'platforms' AND rating IS NOT NULL
),
described AS (
    SELECT 'dim_games' AS model, * FROM (UNPIVOT (FROM dim_games ${column_figures}) ON COLUMNS(*))
    UNION ALL SELECT 'dim_genres', * FROM (UNPIVOT (FROM dim_genres ${column_figures}) ON COLUMNS(*))
    UNION ALL SELECT 'dim_platforms', * FROM (UNPIVOT (FROM dim_platforms ${column_figures}) ON COLUMNS(*))
    UNION ALL SELECT 'dim_stores', * FROM (UNPIVOT (FROM dim_stores ${column_figures}) ON COLUMNS(*))
    UNION ALL SELECT 'dim_tags', * FROM (UNPIVOT (FROM dim_tags ${column_figures}) ON COLUMNS(*))
    UNION ALL SELECT 'fact_games', * FROM (UNPIVOT (FROM fact_games ${column_figures}) ON COLUMNS(*))
    UNION ALL SELECT 'bridge_games_genres', * FROM (UNPIVOT (FROM bridge_games_genres ${column_figures}) ON COLUMNS(*))
    UNION ALL SELECT 'bridge_games_platforms', * FROM (UNPIVOT (FROM bridge_games_platforms ${column_figures}) ON COLUMNS(*))
    UNION ALL SELECT 'bridge_games_stores', * FROM (UNPIVOT (FROM bridge_games_stores ${column_figures}) ON COLUMNS(*))
    UNION ALL SELECT 'bridge_games_tags', * FROM (UNPIVOT (FROM bridge_games_tags ${column_figures}) ON COLUMNS(*))
    UNION ALL SELECT 'report_games', * FROM (UNPIVOT (FROM report_games ${column_figures}) ON COLUMNS(*))
    UNION ALL SELECT 'games_by_genre', * FROM (UNPIVOT (FROM games_by_genre ${column_figures}) ON COLUMNS(*))
    UNION ALL SELECT 'tag_popularity', * FROM (UNPIVOT (FROM tag_popularity ${column_figures}) ON COLUMNS(*))
    UNION ALL SELECT 'top_games_by_platform', * FROM (UNPIVOT (FROM top_games_by_platform ${column_figures}) ON COLUMNS(*))
)
SELECT model, name AS column_name,
    CASE value.type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(value.type) END AS data_type,
    value.total AS row_count, value.total - value.filled AS null_count
FROM described
