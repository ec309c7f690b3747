WITH ${catalog},
by_genre AS (SELECT game_id, genre_id FROM game_genres UNION SELECT game_id, NULL FROM games),
by_platform AS (SELECT game_id, platform_id FROM game_platforms UNION SELECT game_id, NULL FROM games),
by_decade AS (
    SELECT game_id, (floor(year(released) / 10) * 10)::INT AS decade FROM games UNION SELECT game_id, NULL FROM games
)
SELECT genre_id, platform_id, decade, count(*) AS game_count, ${mean_rating} AS avg_rating
FROM games JOIN by_genre USING (game_id) JOIN by_platform USING (game_id) JOIN by_decade USING (game_id)
GROUP BY ALL
