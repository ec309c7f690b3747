WITH ${feed}
SELECT sent.* REPLACE (
    kept.background_image AS background_image, kept.added AS added, kept.added_by_status AS added_by_status,
    kept.suggestions_count AS suggestions_count, kept.reviews_count AS reviews_count, kept.genres AS genres,
    kept.stores AS stores, kept.tags AS tags, kept.esrb_rating AS esrb_rating
)
FROM current_games AS sent LEFT JOIN raw_games AS kept USING (game_id)
