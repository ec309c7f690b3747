WITH ${catalog},
per_game AS (SELECT entity, lookup_id, game_id, count(*) AS copies FROM elements GROUP BY ALL)
SELECT entity, lookup_id, entries.lookup_id IS NOT NULL AS is_known, sum(copies)::BIGINT AS element_count,
    count(*) AS game_count, count(*) FILTER (copies > 1) AS repeating_games
FROM per_game LEFT JOIN entries USING (entity, lookup_id)
GROUP BY ALL HAVING NOT is_known OR repeating_games > 0
