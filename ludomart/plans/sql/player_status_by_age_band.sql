WITH parsed AS (
    SELECT TRY_CAST(esrb_rating AS JSON) AS band, TRY_CAST(added_by_status AS JSON) AS statuses FROM raw_games
),
sent AS (
    SELECT CASE WHEN json_type(band -> 'name') = 'VARCHAR' THEN band ->> 'name' ELSE 'unrated' END AS age_band,
        unnest(json_keys(statuses)) AS status, unnest(statuses ->> '$.*') AS text
    FROM parsed WHERE json_type(statuses) = 'OBJECT'
),
counted AS (
    SELECT *, TRY_CAST(text AS BIGINT) AS people FROM sent WHERE regexp_full_match(text, '[0-9]+') AND people > 0
)
SELECT age_band, status, sum(people)::BIGINT AS players, count(*) AS game_count,
    sum(people) / sum(sum(people)) OVER (PARTITION BY age_band) AS share
FROM counted GROUP BY age_band, status
