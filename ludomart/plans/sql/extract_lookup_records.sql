WITH ${pages},
${walk}
SELECT entity, fetch_id, row_number() OVER (PARTITION BY entity, fetch_id ORDER BY page_no, pos)::INT AS record_no,
    fetched_at, page_no, list_transform([record::VARCHAR], ${spell_like_spark})[1] AS record
FROM records_read ANTI JOIN (SELECT * FROM pages_read WHERE NOT is_good) USING (entity, fetch_id)
WHERE entity <> 'games'
