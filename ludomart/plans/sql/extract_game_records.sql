WITH ${pages},
${walk}
SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY page_no, pos)::INT AS record_no,
    release_day, page_no, id AS game_id,
    CASE WHEN json_type(record -> 'name') = 'VARCHAR' THEN record ->> 'name' END AS name,
    CASE WHEN json_type(record -> 'released') = 'VARCHAR' THEN record ->> 'released' END AS released,
    CASE WHEN json_type(record -> 'updated') = 'VARCHAR' THEN record ->> 'updated' END AS updated_at,
    list_transform([record::VARCHAR], ${spell_like_spark})[1] AS record
FROM records_read ANTI JOIN (SELECT * FROM pages_read WHERE NOT is_good) USING (entity, fetch_id)
WHERE entity = 'games'
