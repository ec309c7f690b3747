WITH ${feed},
different AS (
    SELECT ${staged_columns} FROM last_writes
    EXCEPT
    SELECT ${staged_columns} FROM raw_games
)
SELECT game_id, game_id NOT IN (SELECT game_id FROM raw_games) AS is_new, updated_at,
    CASE WHEN updated_at IS NULL THEN 'null_time' WHEN updated_at = mark THEN 'at_mark' ELSE 'below_mark' END AS reason
FROM different, (SELECT max(updated_at) AS mark FROM raw_games)
WHERE mark IS NOT NULL AND (updated_at IS NULL OR updated_at <= mark)
