WITH ${winners}
SELECT ${game_columns}, fetched_at, fetch_id
FROM records_loaded WHERE entity = 'games'
