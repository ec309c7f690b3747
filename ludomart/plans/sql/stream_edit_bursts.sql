WITH writes AS (SELECT DISTINCT change_id, game_id, synced_at FROM game_changes),
gaps AS (
    SELECT *, synced_at > lag(synced_at) OVER in_order + INTERVAL 30 MINUTE AS follows_gap
    FROM writes WINDOW in_order AS (PARTITION BY game_id ORDER BY synced_at, change_id)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY game_id ORDER BY synced_at, change_id) AS burst FROM gaps
)
SELECT game_id, min(synced_at) AS burst_start, max(synced_at) AS burst_end, count(*) AS change_count
FROM numbered GROUP BY game_id, burst
