WITH ${catalog}
SELECT entity, lookup_id, games_count AS claimed_games, count(game_id) AS linked_games,
    games_count - count(game_id) AS shortfall,
    CASE WHEN games_count > 0 THEN count(game_id) / games_count END AS coverage
FROM entries LEFT JOIN members USING (entity, lookup_id) GROUP BY entity, lookup_id, games_count
