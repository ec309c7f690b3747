WITH ${winners},
causes AS (
    SELECT entity, fetch_id, 1 AS precedence, 'bad_page' AS cause FROM pages_read WHERE NOT is_good
    UNION SELECT entity, fetch_id, 2, 'bad_value' FROM violations SEMI JOIN pages_read USING (entity, fetch_id, page_no)
    UNION SELECT entity, fetch_id, 3, 'null_key' FROM records_read WHERE id IS NULL
    UNION SELECT entity, fetch_id, 4, 'repeated_key' FROM records_read GROUP BY entity, fetch_id, id HAVING count(*) > 1
),
failures AS (SELECT entity, fetch_id, arg_min(cause, precedence) AS failure FROM causes GROUP BY ALL)
SELECT entity, fetch_id, fetches.fetched_at, failure, count(id) AS records_loaded
FROM (SELECT DISTINCT entity, fetch_id, fetched_at FROM landed) AS fetches
LEFT JOIN failures USING (entity, fetch_id) LEFT JOIN records_loaded USING (entity, fetch_id)
GROUP BY ALL
