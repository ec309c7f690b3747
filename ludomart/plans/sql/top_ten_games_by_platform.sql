WITH ${catalog}
SELECT platform_id, platform_name,
    row_number() OVER (
        PARTITION BY platform_id ORDER BY rating DESC, ratings_count DESC NULLS LAST, game_id
    )::INT AS place,
    game_id, name AS game_name, rating, ratings_count
FROM game_platforms JOIN games USING (game_id) WHERE rating IS NOT NULL QUALIFY place <= 10
