WITH ${pages}
SELECT entity, fetch_id, CASE WHEN id IS NULL THEN 'null_key' ELSE 'repeated_key' END AS violation,
    id AS record_id, count(*) AS record_count
FROM records GROUP BY entity, fetch_id, id HAVING id IS NULL OR count(*) > 1
