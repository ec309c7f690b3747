-- The four raw lookup tables together.
raw_entries AS (
    SELECT 'genres' AS entity, genre_id AS lookup_id, * EXCLUDE (genre_id) FROM raw_genres
    UNION ALL BY NAME SELECT 'platforms' AS entity, platform_id AS lookup_id, * EXCLUDE (platform_id) FROM raw_platforms
    UNION ALL BY NAME SELECT 'stores' AS entity, store_id AS lookup_id, * EXCLUDE (store_id) FROM raw_stores
    UNION ALL BY NAME SELECT 'tags' AS entity, tag_id AS lookup_id, * EXCLUDE (tag_id) FROM raw_tags
)
