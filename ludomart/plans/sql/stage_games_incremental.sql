WITH ${feed},
${versions},
interim_games AS (
    SELECT * EXCLUDE (change_id, synced_at, version) FROM versions WHERE synced_at IS NULL OR synced_at < '2026-01-15'
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY version DESC) = 1
),
taken_second AS (
    SELECT interim_games.* FROM interim_games, (SELECT max(updated_at) AS mark FROM raw_games)
    WHERE mark IS NULL OR updated_at > mark
),
staged_second AS (SELECT * FROM taken_second UNION ALL SELECT * FROM raw_games ANTI JOIN taken_second USING (game_id)),
taken_third AS (
    SELECT current_games.* FROM current_games, (SELECT max(updated_at) AS mark FROM staged_second)
    WHERE mark IS NULL OR updated_at > mark
)
SELECT ${staged_columns}
FROM (SELECT * FROM taken_third UNION ALL SELECT * FROM staged_second ANTI JOIN taken_third USING (game_id))
