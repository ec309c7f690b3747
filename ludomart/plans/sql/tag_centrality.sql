WITH RECURSIVE ${catalog},
${tag_pairs},
edges AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY giver) AS portion
    FROM (
        SELECT unnest([tag_a, tag_b]) AS giver, unnest([tag_b, tag_a]) AS taker, shared_games AS weight FROM tag_pairs
    )
),
scores AS (
    SELECT 0 AS step, giver AS tag_id, count(*) AS neighbours, count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM edges GROUP BY giver
    UNION ALL
    SELECT step + 1, taker, count(*), n, 0.15 / n + 0.85 * sum(score * portion)
    FROM scores JOIN edges ON giver = tag_id WHERE step < 20 GROUP BY step, taker, n
)
SELECT tag_id, neighbours, score FROM scores WHERE step = 20
