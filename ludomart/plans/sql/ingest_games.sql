WITH ${ingested}
SELECT * FROM games
