WITH outcomes AS (
    SELECT game_id,
        name IS NOT NULL AND trim(name, ' ') <> '' AS has_title,
        released IS NOT NULL OR coalesce(tba, false) AS has_release_date,
        updated_at IS NOT NULL AS has_update_time,
        rating >= 0 AND rating <= 5 AS rating_from_0_to_5,
        metacritic >= 0 AND metacritic <= 100 AS metacritic_from_0_to_100,
        least(ratings_count, reviews_text_count, playtime) >= 0 AS counts_not_negative,
        (rating > 0) = (ratings_count > 0) AS rated_only_with_votes,
        CASE WHEN ratings_count > 0 THEN released <= updated_at END AS voted_only_after_release,
        CASE WHEN COLUMNS('^(genres|platforms|stores|tags)$') NOT IN ('', 'null')
            THEN json_type(TRY_CAST(COLUMNS('^(genres|platforms|stores|tags)$') AS JSON)) IS NOT DISTINCT FROM 'ARRAY'
        END AS '\1_is_json_array'
    FROM raw_games
)
SELECT expectation, count(is_met) AS games_checked, count(*) FILTER (NOT is_met) AS games_failing,
    min(game_id) FILTER (NOT is_met) AS first_failing_game
FROM (SELECT * FROM outcomes UNION ALL BY NAME SELECT NULL AS game_id)
    UNPIVOT INCLUDE NULLS (is_met FOR expectation IN (COLUMNS(* EXCLUDE (game_id))))
GROUP BY expectation
