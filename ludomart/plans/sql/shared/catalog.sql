${raw_entries},
entries AS (SELECT * FROM raw_entries),
games AS (SELECT * FROM raw_games),
${links}
