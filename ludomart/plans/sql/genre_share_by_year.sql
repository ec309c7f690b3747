WITH ${catalog},
counts AS (
    SELECT genre_id, year(released)::INT AS release_year, count(*) AS game_count
    FROM game_genres JOIN games USING (game_id) WHERE released IS NOT NULL GROUP BY ALL
)
SELECT own.*,
    own.game_count / (SELECT count(*) FROM games WHERE year(released) = own.release_year) AS share,
    coalesce(previous.game_count, 0) AS previous_count,
    sum(own.game_count) OVER (PARTITION BY own.genre_id ORDER BY own.release_year)::BIGINT AS running_count,
    rank() OVER (PARTITION BY own.release_year ORDER BY own.game_count DESC)::INT AS year_rank
FROM counts AS own
LEFT JOIN counts AS previous ON previous.genre_id = own.genre_id AND previous.release_year = own.release_year - 1
