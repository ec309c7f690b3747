WITH ${pages},
${violations},
capped AS (SELECT '' WHERE false),
${reading},
${outcome},
${raw_entries},
stored AS (
    SELECT 'games' AS entity, game_id AS id, name FROM raw_games
    UNION ALL SELECT entity, lookup_id, name FROM raw_entries
)
SELECT entity, id AS record_id, nullif(record ->> 'name', 'NaT') AS name, fetch_id FROM winners
UNION ALL SELECT entity, id, name, NULL FROM stored ANTI JOIN winners USING (entity, id)
