WITH ${catalog}
SELECT lookup_id AS tag_id, entry_name AS tag_name, count(*) AS tagged_game_count
FROM links WHERE entity = 'tags' GROUP BY ALL ORDER BY tagged_game_count DESC
