WITH ${pages},
${violations},
pages_read AS (
    SELECT * FROM responses AS page
    WHERE entity = 'games' AND page_no BETWEEN 1 AND 5 AND page_no - 1 = (
        SELECT count(*) FROM responses AS earlier
        WHERE earlier.entity = 'games' AND earlier.fetch_id = page.fetch_id
            AND earlier.page_no BETWEEN 1 AND page.page_no - 1 AND earlier.has_next
    )
),
records_read AS (SELECT * FROM records SEMI JOIN pages_read USING (entity, fetch_id, page_no)),
failed AS (
    SELECT fetch_id FROM pages_read WHERE NOT is_good
    UNION SELECT fetch_id FROM records_read GROUP BY fetch_id, id HAVING id IS NULL OR count(*) > 1
    UNION SELECT fetch_id FROM violations SEMI JOIN pages_read USING (entity, fetch_id, page_no)
        WHERE field_name NOT IN ('added', 'suggestions_count', 'reviews_count')
),
winners AS (
    SELECT * FROM records_read ANTI JOIN failed USING (fetch_id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
${typed_games}
SELECT sent.* REPLACE (
    kept.background_image AS background_image, kept.added AS added, kept.added_by_status AS added_by_status,
    kept.suggestions_count AS suggestions_count, kept.reviews_count AS reviews_count, kept.genres AS genres,
    kept.stores AS stores, kept.tags AS tags, kept.esrb_rating AS esrb_rating
)
FROM typed_games AS sent LEFT JOIN raw_games AS kept USING (game_id)
UNION ALL SELECT * FROM raw_games ANTI JOIN typed_games USING (game_id)
