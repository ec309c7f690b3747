WITH ${catalog},
offers AS (
    SELECT entity, lookup_id, game_id, rating, count(*) OVER (PARTITION BY entity, game_id) = 1 AS is_exclusive
    FROM members JOIN games USING (game_id)
)
SELECT entity, lookup_id, count(game_id) AS game_count, count(*) FILTER (is_exclusive) AS exclusive_games,
    sum(rating) FILTER (is_exclusive)::DOUBLE / count(rating) FILTER (is_exclusive) AS exclusive_rating,
    sum(rating) FILTER (NOT is_exclusive)::DOUBLE / count(rating) FILTER (NOT is_exclusive) AS shared_rating
FROM entries LEFT JOIN offers USING (entity, lookup_id) WHERE entity IN ('platforms', 'stores') GROUP BY ALL
