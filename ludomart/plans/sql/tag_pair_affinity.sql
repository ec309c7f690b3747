WITH ${catalog},
${tag_pairs}
SELECT *, shared_games * (SELECT count(DISTINCT game_id) FROM game_tags) / (games_a * games_b) AS lift
FROM tag_pairs WHERE shared_games >= 5
