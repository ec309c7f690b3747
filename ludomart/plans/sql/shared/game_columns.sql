id AS game_id,
    nullif(record ->> 'name', 'NaT') AS name,
    nullif(record ->> 'slug', 'NaT') AS slug,
    TRY_CAST(record ->> 'released' AS DATE) AS released,
    TRY_CAST(record ->> 'tba' AS BOOLEAN) AS tba,
    nullif(record ->> 'background_image', 'NaT') AS background_image,
    TRY_CAST(record ->> 'rating' AS DECIMAL(3, 2)) AS rating,
    nullif(record ->> 'ratings', 'NaT') AS ratings,
    TRY_CAST(record ->> 'rating_top' AS DECIMAL(5, 2)) AS rating_top,
    TRY_CAST(record ->> 'ratings_count' AS INT) AS ratings_count,
    TRY_CAST(record ->> 'reviews_text_count' AS INT) AS reviews_text_count,
    TRY_CAST(record ->> 'metacritic' AS DECIMAL(5, 2)) AS metacritic,
    TRY_CAST(record ->> 'added' AS INT) AS added,
    nullif(record ->> 'added_by_status', 'NaT') AS added_by_status,
    TRY_CAST(record ->> 'playtime' AS DECIMAL(5, 2)) AS playtime,
    TRY_CAST(record ->> 'suggestions_count' AS INT) AS suggestions_count,
    TRY_CAST(record ->> 'updated' AS TIMESTAMP) AS updated_at,
    TRY_CAST(record ->> 'reviews_count' AS INT) AS reviews_count,
    nullif(record ->> 'platforms', 'NaT') AS platforms,
    nullif(record ->> 'genres', 'NaT') AS genres,
    nullif(record ->> 'stores', 'NaT') AS stores,
    nullif(record ->> 'tags', 'NaT') AS tags,
    nullif(record ->> 'esrb_rating', 'NaT') AS esrb_rating
