WITH ${catalog}
SELECT lookup_id AS genre_id, entry_name AS genre_name, count(DISTINCT game_id) AS game_count,
    ${mean_rating} AS avg_genre_rating
FROM links JOIN games USING (game_id) WHERE entity = 'genres' GROUP BY ALL
