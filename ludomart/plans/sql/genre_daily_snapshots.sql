WITH ${versions},
standing AS (
    SELECT snapshot_day, game_id, rating, genres
    FROM (SELECT DISTINCT synced_at::DATE AS snapshot_day FROM game_changes)
    JOIN versions ON synced_at IS NULL OR synced_at::DATE <= snapshot_day
    QUALIFY row_number() OVER (PARTITION BY snapshot_day, game_id ORDER BY version DESC) = 1
),
members AS (
    SELECT DISTINCT snapshot_day, game_id, rating, TRY_CAST(id AS BIGINT) AS genre_id
    FROM (SELECT *, unnest(TRY_CAST(genres AS JSON) ->> '$[*].id') AS id FROM standing)
    WHERE regexp_full_match(id, '-?[0-9]+')
)
SELECT snapshot_day, genre_id, count(*) AS game_count, ${mean_rating} AS avg_rating
FROM members SEMI JOIN raw_genres USING (genre_id) GROUP BY ALL
