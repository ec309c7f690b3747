-- The pages and records that each fetch reads: a page is read if all before it lead on. Needs the pages,
-- and the `capped` entities.
pages_read AS (
    SELECT * FROM responses AS page
    WHERE page_no >= 1 AND (page_no <= 20 OR entity NOT IN (FROM capped))
        AND page_no - 1 = (
            SELECT count(*) FROM responses AS earlier
            WHERE earlier.entity = page.entity AND earlier.fetch_id = page.fetch_id
                AND earlier.page_no BETWEEN 1 AND page.page_no - 1 AND earlier.has_next AND earlier.record_count > 0
        )
),
records_read AS (SELECT * FROM records SEMI JOIN pages_read USING (entity, fetch_id, page_no))
