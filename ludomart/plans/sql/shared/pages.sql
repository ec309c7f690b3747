-- Every landed page once, opened if it is good, and the elements of the good pages' results.
landed AS (
    SELECT 'games' AS entity, release_day, fetch_id, page_no, fetched_at, http_status, body FROM game_pages
    UNION
    SELECT entity, NULL, fetch_id, page_no, fetched_at, http_status, body FROM lookup_pages
),
opened AS (
    SELECT * EXCLUDE (body),
        CASE WHEN http_status < 400 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
            THEN TRY_CAST(body AS JSON) END AS doc
    FROM landed
),
responses AS (
    SELECT *,
        doc IS NOT NULL AS is_good,
        CASE WHEN doc IS NOT NULL THEN coalesce(json_array_length(doc -> 'results'), 0)::INT END AS record_count,
        CASE WHEN doc IS NOT NULL
            THEN coalesce(json_type(doc -> 'next') = 'VARCHAR' AND (doc ->> 'next') <> '', false) END AS has_next,
        CASE WHEN regexp_full_match(doc ->> 'count', '-?[0-9]+')
            THEN TRY_CAST(doc ->> 'count' AS BIGINT) END AS listed_count
    FROM opened
),
records AS (
    SELECT *,
        CASE WHEN regexp_full_match(record ->> 'id', '-?[0-9]+') THEN TRY_CAST(record ->> 'id' AS BIGINT) END AS id
    FROM (
        SELECT entity, release_day, fetch_id, page_no, fetched_at,
            generate_subscripts(elements, 1)::INT AS pos, coalesce(unnest(elements), 'null'::JSON) AS record
        FROM (SELECT *, json_extract(doc, '$.results[*]') AS elements FROM responses WHERE record_count > 0)
    )
),
object_records AS (SELECT * FROM records WHERE json_type(record) = 'OBJECT')
