-- Each write of the feed once, each game's last write, and the games after all of them.
writes AS (SELECT DISTINCT * FROM game_changes),
last_writes AS (
    SELECT * FROM writes QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY synced_at DESC, change_id DESC) = 1
),
current_games AS (
    SELECT * EXCLUDE (change_id, synced_at) FROM last_writes
    UNION ALL SELECT * FROM raw_games ANTI JOIN last_writes USING (game_id)
)
