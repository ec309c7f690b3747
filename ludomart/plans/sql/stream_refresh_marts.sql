WITH ${feed},
${raw_entries},
entries AS (SELECT * FROM raw_entries),
games AS (SELECT * FROM current_games),
${links}
SELECT lookup_id AS tag_id, entry_name AS tag_name, count(*) AS tagged_game_count
FROM links WHERE entity = 'tags' GROUP BY ALL
