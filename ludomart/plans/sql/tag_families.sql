WITH RECURSIVE ${catalog},
${tag_pairs},
joins AS (
    SELECT unnest([tag_a, tag_b]) AS one, unnest([tag_b, tag_a]) AS other
    FROM tag_pairs WHERE shared_games >= 3 AND shared_games * 10 >= 3 * (games_a + games_b - shared_games)
),
reach AS (
    SELECT tag_id, tag_id AS reached FROM tag_counts
    UNION SELECT tag_id, other FROM reach JOIN joins ON one = reached
),
families AS (SELECT tag_id, min(reached) AS family_id, count(*) AS family_size FROM reach GROUP BY tag_id),
family_games AS (
    SELECT family_id, count(DISTINCT game_id) AS family_games FROM families JOIN game_tags USING (tag_id) GROUP BY ALL
)
SELECT tag_id, family_id, family_size, family_games FROM families JOIN family_games USING (family_id)
