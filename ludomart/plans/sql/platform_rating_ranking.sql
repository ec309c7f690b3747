WITH ${catalog},
totals AS (
    SELECT platform_id, platform_name, count(*) AS rated_games, ${mean_rating} AS avg_rating,
        median(rating::DOUBLE) AS median_rating, max(rating) AS best_rating, sum(rating) AS rating_sum
    FROM game_platforms JOIN games USING (game_id) WHERE rating IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (rating_sum), (
    SELECT 1 + count(*) FROM totals AS other
    WHERE other.rating_sum * own.rated_games > own.rating_sum * other.rated_games
)::INT AS platform_rank
FROM totals AS own
