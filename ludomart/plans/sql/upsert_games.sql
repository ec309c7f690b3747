WITH ${feed}
SELECT * FROM current_games
