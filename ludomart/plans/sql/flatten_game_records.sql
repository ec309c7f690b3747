WITH RECURSIVE ${pages},
nodes AS (
    SELECT fetch_id, page_no, pos, NULL::VARCHAR AS field_path, record AS value
    FROM object_records WHERE entity = 'games'
    UNION ALL
    SELECT fetch_id, page_no, pos, concat_ws('.', field_path, unnest(json_keys(value))), unnest(value -> '$.*')
    FROM nodes WHERE json_type(value) = 'OBJECT'
),
kinds AS (SELECT *, ${kind} AS kind FROM nodes)
SELECT fetch_id, page_no, pos, field_path, kind,
    CASE WHEN kind IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
    CASE WHEN kind = 'number' THEN value::DOUBLE END AS number_value,
    CASE WHEN kind = 'array' THEN json_array_length(value)::INT END AS array_length
FROM kinds WHERE kind <> 'object'
