WITH ${pages}
SELECT entity, fetched_at::DATE AS fetch_day, count(*) AS page_count,
    count(*) FILTER (http_status >= 400) AS error_pages,
    count(*) FILTER (http_status < 400 AND NOT is_good) AS broken_pages,
    count(*) FILTER (responses.record_count = 0) AS empty_pages,
    coalesce(sum(responses.record_count), 0)::BIGINT AS record_count
FROM responses GROUP BY ALL
