WITH ${pages}
SELECT entity, fetch_id, page_no, coalesce(release_day, fetched_at::DATE) AS folder_day,
    is_good, record_count, has_next, listed_count
FROM responses
