WITH ${feed}
SELECT current_games.*, synced_at, change_id FROM current_games LEFT JOIN last_writes USING (game_id)
