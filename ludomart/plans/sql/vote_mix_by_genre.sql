WITH ${catalog},
sent AS (SELECT game_id, unnest(TRY_CAST(ratings AS JSON) -> '$[*]') AS vote FROM games),
votes AS (
    SELECT game_id, vote ->> 'title' AS title, TRY_CAST(vote ->> 'count' AS BIGINT) AS voters
    FROM sent
    WHERE json_type(vote -> 'title') = 'VARCHAR' AND regexp_full_match(vote ->> 'count', '[0-9]+') AND voters > 0
)
SELECT genre_id, title, sum(voters)::BIGINT AS votes, count(DISTINCT game_id) AS game_count,
    sum(voters) / sum(sum(voters)) OVER (PARTITION BY genre_id) AS vote_share
FROM game_genres JOIN votes USING (game_id) GROUP BY genre_id, title
