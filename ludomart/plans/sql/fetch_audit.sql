WITH ${pages},
fetched AS (SELECT * FROM responses WHERE entity = 'games'),
steps AS (
    SELECT fetch_id, numbers.release_day, page_no, CASE
        WHEN is_good IS NULL THEN 'missing_page' WHEN NOT is_good THEN 'bad_page'
        WHEN record_count = 0 THEN 'empty_page' WHEN NOT has_next THEN 'last_page'
        WHEN page_no = 20 THEN 'page_cap' END AS reason
    FROM (SELECT DISTINCT fetch_id, release_day, unnest(range(1, 21))::INT AS page_no FROM fetched) AS numbers
    LEFT JOIN fetched USING (fetch_id, page_no)
),
stops AS (
    SELECT fetch_id, release_day, arg_min(reason, page_no) AS stop_reason, min(page_no) AS stop_page
    FROM steps WHERE reason IS NOT NULL GROUP BY ALL
),
totals AS (
    SELECT stops.*,
        coalesce(sum(record_count) FILTER (page_no BETWEEN 1 AND stop_page), 0)::BIGINT AS records_read,
        max(listed_count) FILTER (page_no = 1) AS listed_count,
        count(*) FILTER (page_no > stop_page) AS pages_ignored
    FROM stops JOIN fetched USING (fetch_id) GROUP BY ALL
)
SELECT * EXCLUDE (pages_ignored), listed_count - records_read AS records_missed, pages_ignored FROM totals
