WITH ${feed},
${raw_entries},
entries AS (SELECT * FROM raw_entries),
old_links AS (WITH games AS (SELECT * FROM raw_games), ${links} SELECT *, false AS is_new FROM links),
new_links AS (WITH games AS (SELECT * FROM current_games), ${links} SELECT *, true AS is_new FROM links)
SELECT entity, game_id, lookup_id,
    count(*) FILTER (NOT is_new)::INT AS links_before, count(*) FILTER (is_new)::INT AS links_after
FROM (SELECT * FROM old_links UNION ALL SELECT * FROM new_links)
GROUP BY ALL HAVING links_before <> links_after
