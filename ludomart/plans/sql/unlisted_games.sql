WITH ${pages}
SELECT game_id, name, released, count(DISTINCT fetch_id) AS fetch_count, max(fetched_at) AS last_fetched_at
FROM raw_games JOIN responses ON released = release_day AND is_good
WHERE NOT EXISTS (SELECT 1 FROM records WHERE entity = 'games' AND id = game_id)
GROUP BY ALL
