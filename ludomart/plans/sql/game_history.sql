WITH ${versions},
openers AS (
    SELECT * FROM versions
    QUALIFY (name, slug, released)
        IS DISTINCT FROM lag((name, slug, released)) OVER (PARTITION BY game_id ORDER BY version)
)
SELECT game_id, row_number() OVER in_order::INT AS version_no, name AS game_name, slug AS game_slug, released,
    synced_at AS valid_from, lead(synced_at) OVER in_order AS valid_to,
    lead(version) OVER in_order IS NULL AS is_current
FROM openers WINDOW in_order AS (PARTITION BY game_id ORDER BY version)
