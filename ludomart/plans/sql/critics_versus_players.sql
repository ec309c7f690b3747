WITH ${catalog}
SELECT genre_id, count(*) AS game_count, sum(metacritic)::DOUBLE / count(*) AS avg_metacritic,
    ${mean_rating} AS avg_rating,
    CASE WHEN count(DISTINCT metacritic) > 1 AND count(DISTINCT rating) > 1
        THEN corr(metacritic, rating) END AS correlation,
    count(*) FILTER (metacritic > 20 * rating) AS critics_higher
FROM game_genres JOIN games USING (game_id) WHERE metacritic IS NOT NULL AND rating > 0 GROUP BY genre_id
