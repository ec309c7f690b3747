WITH ${pages},
listed AS (
    SELECT entity, id AS lookup_id, nullif(record ->> 'name', 'NaT') AS name,
        CASE WHEN regexp_full_match(record ->> 'games_count', '-?[0-9]+')
            THEN TRY_CAST(record ->> 'games_count' AS INT) END AS games_count,
        CASE WHEN entity = 'stores' THEN nullif(record ->> 'domain', 'NaT') END AS domain
    FROM records WHERE entity <> 'games' AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity, id ORDER BY fetched_at DESC, fetch_id DESC, page_no DESC, pos DESC
    ) = 1
)
SELECT * FROM listed
UNION ALL
SELECT 'tags', tag_id, name, games_count, NULL FROM raw_tags
WHERE tag_id NOT IN (SELECT lookup_id FROM listed WHERE entity = 'tags')
