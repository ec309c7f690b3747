-- Each game's links of each kind and its rows in the wide report. Needs the catalog.
link_counts AS (
    SELECT *, greatest(genre_links, 1)::BIGINT * greatest(platform_links, 1)
        * greatest(store_links, 1) * greatest(tag_links, 1) AS report_rows
    FROM (
        SELECT game_id,
            count(*) FILTER (entity = 'genres')::INT AS genre_links,
            count(*) FILTER (entity = 'platforms')::INT AS platform_links,
            count(*) FILTER (entity = 'stores')::INT AS store_links,
            count(*) FILTER (entity = 'tags')::INT AS tag_links
        FROM games LEFT JOIN links USING (game_id) GROUP BY game_id
    )
)
