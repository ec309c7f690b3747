SELECT (floor(year(released) / 10) * 10)::INT AS decade, count(*) AS game_count, ${mean_rating} AS avg_rating
FROM raw_games WHERE released IS NOT NULL GROUP BY ALL
