-- The values in object records that their columns cannot hold. Needs the pages.
checked_fields(is_game, field_name, rule) AS (
    VALUES (true, 'id', 'long'), (true, 'ratings_count', 'int'), (true, 'reviews_text_count', 'int'),
        (true, 'added', 'int'), (true, 'suggestions_count', 'int'), (true, 'reviews_count', 'int'),
        (true, 'rating', 'below_10'), (true, 'rating_top', 'below_1000'), (true, 'metacritic', 'below_1000'),
        (true, 'playtime', 'below_1000'), (true, 'tba', 'boolean'), (true, 'released', 'date'),
        (true, 'updated', 'time'), (false, 'id', 'long'), (false, 'games_count', 'int')
),
violations AS (
    SELECT entity, fetch_id, page_no, pos, field_name,
        CASE WHEN rule = 'boolean' THEN sent::VARCHAR ELSE text END AS raw_value
    FROM (
        SELECT *, json_extract(record, field_name) AS sent, json_extract_string(record, field_name) AS text
        FROM object_records JOIN checked_fields ON is_game = (entity = 'games')
    )
    WHERE text <> 'NaT' AND NOT CASE rule
        WHEN 'long' THEN regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL
        WHEN 'int' THEN regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS INT) IS NOT NULL
        WHEN 'below_10' THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND TRY_CAST(text AS DECIMAL(3, 2)) IS NOT NULL AND abs(TRY_CAST(text AS DOUBLE)) < 9.995
        WHEN 'below_1000' THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND TRY_CAST(text AS DECIMAL(5, 2)) IS NOT NULL AND abs(TRY_CAST(text AS DOUBLE)) < 999.995
        WHEN 'boolean' THEN json_type(sent) = 'BOOLEAN'
        WHEN 'date' THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND text > '0001' AND TRY_CAST(text AS DATE) IS NOT NULL
        WHEN 'time' THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            AND text > '0001' AND TRY_CAST(text AS TIMESTAMP) IS NOT NULL
    END
)
