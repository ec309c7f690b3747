-- Each game's starting row and writes, numbered in order.
versions AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY synced_at NULLS FIRST, change_id) AS version
    FROM (SELECT DISTINCT * FROM game_changes UNION ALL BY NAME SELECT * FROM raw_games)
)
