WITH ${pages},
${release_days},
uncovered AS (
    SELECT release_day, release_day - row_number() OVER (ORDER BY release_day)::INT AS stretch
    FROM release_days ANTI JOIN (SELECT * FROM responses WHERE page_no = 1 AND is_good) USING (release_day)
)
SELECT min(release_day) AS first_day, max(release_day) AS last_day,
    count(DISTINCT release_day)::INT AS day_count, count(DISTINCT fetch_id) AS fetch_count
FROM uncovered LEFT JOIN game_pages USING (release_day) GROUP BY stretch
