WITH ${catalog},
${link_counts},
kinds AS (
    SELECT kind,
        (SELECT count(*) FROM entries WHERE entity = kind) AS entry_count,
        (SELECT count(*) FROM links WHERE entity = kind) AS link_count
    FROM (SELECT unnest(['genres', 'platforms', 'stores', 'tags']) AS kind)
)
SELECT 'staging' AS layer, 'games' AS model, count(*) AS row_count FROM games
UNION ALL SELECT 'staging', kind, entry_count FROM kinds
UNION ALL SELECT 'marts', 'dim_' || kind, entry_count FROM kinds
UNION ALL SELECT 'marts', 'bridge_games_' || kind, link_count FROM kinds
UNION ALL SELECT 'marts', 'dim_games', count(*) FROM games
UNION ALL SELECT 'marts', 'fact_games', count(*) FROM games
UNION ALL SELECT 'marts', 'report_games', coalesce(sum(report_rows), 0)::BIGINT FROM link_counts
UNION ALL SELECT 'marts', 'games_by_genre', count(DISTINCT genre_id) FROM game_genres
UNION ALL SELECT 'marts', 'tag_popularity', count(DISTINCT tag_id) FROM game_tags
UNION ALL SELECT 'marts', 'top_games_by_platform', count(rating)
    FROM links JOIN games USING (game_id) WHERE entity = 'platforms'
