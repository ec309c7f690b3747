WITH ${catalog}
SELECT genre_id, genre_name, tag_id, tag_name, count(*) AS game_count,
    rank() OVER (PARTITION BY genre_id ORDER BY count(*) DESC)::INT AS tag_rank
FROM game_genres JOIN game_tags USING (game_id) GROUP BY genre_id, genre_name, tag_id, tag_name
