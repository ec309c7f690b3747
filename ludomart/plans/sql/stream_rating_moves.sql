WITH rated AS (SELECT DISTINCT change_id, game_id, synced_at, rating FROM game_changes WHERE rating > 0)
SELECT game_id, count(*) AS observations,
    first(rating ORDER BY synced_at, change_id) AS first_rating,
    last(rating ORDER BY synced_at, change_id) AS last_rating,
    min(rating) AS min_rating, max(rating) AS max_rating,
    (last_rating - first_rating)::DECIMAL(4, 2) AS rating_move, max(synced_at) AS last_synced_at
FROM rated GROUP BY game_id
