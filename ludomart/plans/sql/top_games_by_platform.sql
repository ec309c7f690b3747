WITH ${catalog}
SELECT entry_name AS platform_name, rank() OVER (PARTITION BY lookup_id ORDER BY rating DESC)::INT AS platform_rank,
    name AS game_name, rating
FROM links JOIN games USING (game_id) WHERE entity = 'platforms' AND rating IS NOT NULL ORDER BY rating DESC
