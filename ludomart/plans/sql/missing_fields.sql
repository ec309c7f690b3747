WITH ${pages},
expected AS (
    SELECT entity, unnest(names) AS field_name FROM (VALUES
        ('games', ['id', 'name', 'slug', 'released', 'tba', 'background_image', 'rating', 'ratings', 'rating_top',
            'ratings_count', 'reviews_text_count', 'metacritic', 'added', 'added_by_status', 'playtime',
            'suggestions_count', 'updated', 'reviews_count', 'platforms', 'genres', 'stores', 'tags', 'esrb_rating',
            'user_game', 'community_rating', 'saturated_color', 'dominant_color', 'parent_platforms', 'clip',
            'short_screenshots']),
        ('genres', ['id', 'name', 'slug', 'games_count', 'image_background', 'games']),
        ('platforms', ['id', 'name', 'slug', 'games_count', 'image_background', 'games', 'image', 'year_start',
            'year_end']),
        ('stores', ['id', 'name', 'slug', 'games_count', 'image_background', 'games', 'domain']),
        ('tags', ['id', 'name', 'slug', 'games_count', 'image_background', 'games', 'language'])
    ) AS lists(entity, names)
),
fetches AS (
    SELECT entity, fetch_id, count(*) AS record_count, flatten(list(json_keys(record))) AS present
    FROM object_records GROUP BY entity, fetch_id
)
SELECT entity, fetch_id, field_name, record_count
FROM fetches JOIN expected USING (entity) WHERE NOT list_contains(present, field_name)
