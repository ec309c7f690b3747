-- Games per tag and per pair of tags. Needs the catalog.
tag_counts AS (SELECT tag_id, count(*) AS games FROM game_tags GROUP BY tag_id),
tag_pairs AS (
    SELECT shared.*, a.games AS games_a, b.games AS games_b
    FROM (
        SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS shared_games
        FROM game_tags AS a JOIN game_tags AS b ON a.game_id = b.game_id AND a.tag_id < b.tag_id
        GROUP BY ALL
    ) AS shared
    JOIN tag_counts AS a ON a.tag_id = tag_a JOIN tag_counts AS b ON b.tag_id = tag_b
)
