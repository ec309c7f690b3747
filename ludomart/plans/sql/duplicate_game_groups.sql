WITH RECURSIVE marks AS (
    SELECT game_id, unnest([1, 2, 3]) AS kind, unnest([
        trim(regexp_replace(
            translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
        ), ' '),
        slug,
        background_image
    ]) AS value
    FROM raw_games
),
matches AS (
    SELECT a.game_id AS one, b.game_id AS other FROM marks AS a JOIN marks AS b USING (kind, value) WHERE value <> ''
),
reach AS (
    SELECT game_id, game_id AS reached FROM raw_games
    UNION SELECT game_id, other FROM reach JOIN matches ON one = reached
)
SELECT game_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY game_id
