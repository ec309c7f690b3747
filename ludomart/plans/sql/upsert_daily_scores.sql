WITH ${versions}
SELECT game_id, updated_at::DATE AS updated_day, rating, ratings_count, metacritic, updated_at
FROM versions WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, updated_day ORDER BY version DESC) = 1
