WITH ${catalog},
voted AS (SELECT game_id, name, rating, ratings_count FROM games WHERE rating > 0 AND ratings_count > 0),
weighted AS (
    SELECT *, ((rating * ratings_count)::DOUBLE + 25 * (SELECT ${mean_rating} FROM voted))
        / (ratings_count::BIGINT + 25) AS weighted_rating
    FROM voted
)
SELECT genre_id, genre_name,
    row_number() OVER (PARTITION BY genre_id ORDER BY weighted_rating DESC, game_id)::INT AS place,
    game_id, name AS game_name, rating, ratings_count, weighted_rating
FROM game_genres JOIN weighted USING (game_id) QUALIFY place <= 10
