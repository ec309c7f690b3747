WITH copies AS (
    SELECT 'games' AS table_name, ${column_counts} FROM raw_games
    UNION ALL BY NAME SELECT 'genres' AS table_name, ${column_counts} FROM raw_genres
    UNION ALL BY NAME SELECT 'platforms' AS table_name, ${column_counts} FROM raw_platforms
    UNION ALL BY NAME SELECT 'stores' AS table_name, ${column_counts} FROM raw_stores
    UNION ALL BY NAME SELECT 'tags' AS table_name, ${column_counts} FROM raw_tags
)
SELECT table_name, column_name, row_count, row_count - counts[1] AS null_count, counts[2] AS distinct_count
FROM (UNPIVOT copies ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE counts)
