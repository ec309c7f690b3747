WITH ${ingested},
${links}
SELECT entity, game_id, lookup_id, count(*) AS link_count, name AS game_name, rating, entry_name AS lookup_name
FROM links JOIN games USING (game_id)
GROUP BY ALL
