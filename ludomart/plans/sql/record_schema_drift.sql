WITH ${pages},
fields AS (
    SELECT entity, fetched_at, unnest(json_keys(record)) AS field_name, unnest(record -> '$.*') AS value
    FROM object_records
),
totals AS (SELECT entity, count(*) AS all_records FROM object_records GROUP BY entity)
SELECT entity, field_name, ${kind} AS kind,
    count(*) AS record_count, count(*) / any_value(all_records) AS share,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields JOIN totals USING (entity) GROUP BY ALL
