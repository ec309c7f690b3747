WITH ${feed},
${raw_entries},
entries AS (SELECT * FROM raw_entries),
taken AS (
    SELECT current_games.* FROM current_games, (SELECT max(updated_at) AS mark FROM raw_games)
    WHERE mark IS NULL OR updated_at > mark
),
games AS (SELECT * FROM taken UNION ALL SELECT * FROM raw_games ANTI JOIN taken USING (game_id)),
${links}
SELECT lookup_id AS genre_id, entry_name AS genre_name, count(DISTINCT game_id) AS game_count,
    ${mean_rating} AS avg_genre_rating
FROM links JOIN games USING (game_id) WHERE entity = 'genres' GROUP BY ALL
