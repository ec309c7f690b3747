WITH writes AS (
    SELECT DISTINCT change_id, game_id, synced_at, (epoch_us(synced_at) - epoch_us(updated_at)) / 1e6 AS lag
    FROM game_changes
)
SELECT date_trunc('hour', synced_at) AS hour_start, count(*) AS change_count, count(DISTINCT game_id) AS game_count,
    count(*) FILTER (lag > 3600) AS late_changes, count(*) FILTER (lag IS NULL) AS undated_changes,
    max(lag) AS max_lag_seconds
FROM writes GROUP BY ALL
