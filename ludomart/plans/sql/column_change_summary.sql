WITH ${versions},
cells AS (
    SELECT * FROM (
        SELECT game_id, version, synced_at, COLUMNS(* EXCLUDE (game_id, version, synced_at, change_id))::VARCHAR
        FROM versions
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (game_id, version, synced_at))))
),
steps AS (SELECT *, lag(value) OVER (PARTITION BY game_id, column_name ORDER BY version) AS previous FROM cells)
SELECT synced_at::DATE AS sync_day, column_name, count(*) AS change_count, count(DISTINCT game_id) AS game_count,
    count(*) FILTER (value IS NULL) AS set_to_null, count(*) FILTER (previous IS NULL) AS set_from_null
FROM steps WHERE version > 1 AND value IS DISTINCT FROM previous GROUP BY ALL
