WITH ${ingested},
${links}
SELECT entity, lookup_id, entries.name, count(game_id) AS link_count, count(DISTINCT game_id) AS game_count,
    ${mean_rating} AS avg_rating
FROM entries LEFT JOIN links USING (entity, lookup_id) LEFT JOIN games USING (game_id)
GROUP BY ALL
