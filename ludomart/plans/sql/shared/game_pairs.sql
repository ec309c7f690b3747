-- All pairs of games with eight or more tags that share one. Needs the catalog.
well_tagged AS (SELECT *, count(*) OVER (PARTITION BY game_id) AS size FROM game_tags QUALIFY size >= 8),
game_pairs AS (
    SELECT a.game_id AS game_a, b.game_id AS game_b, count(*) AS shared, a.size + b.size - count(*) AS either
    FROM well_tagged AS a JOIN well_tagged AS b ON a.tag_id = b.tag_id AND a.game_id < b.game_id
    GROUP BY a.game_id, b.game_id, a.size, b.size
)
