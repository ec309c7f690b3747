SELECT ${staged_columns}
FROM game_changes
QUALIFY rank() OVER (PARTITION BY game_id ORDER BY date_trunc('week', synced_at) DESC) = 1
UNION ALL
SELECT ${staged_columns}
FROM raw_games ANTI JOIN game_changes USING (game_id)
