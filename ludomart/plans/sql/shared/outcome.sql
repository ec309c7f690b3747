-- The failed fetches, and for each id the record of its last successful fetch. Needs what they read.
failed AS (
    SELECT entity, fetch_id FROM pages_read WHERE NOT is_good
    UNION SELECT entity, fetch_id FROM records_read GROUP BY entity, fetch_id, id HAVING id IS NULL OR count(*) > 1
    UNION SELECT entity, fetch_id FROM violations SEMI JOIN pages_read USING (entity, fetch_id, page_no)
),
records_loaded AS (SELECT * FROM records_read ANTI JOIN failed USING (entity, fetch_id)),
winners AS MATERIALIZED (
    SELECT * FROM records_loaded
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
