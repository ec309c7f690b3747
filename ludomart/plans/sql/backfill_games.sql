WITH ${winners},
${release_days},
in_range AS (SELECT * FROM records_loaded SEMI JOIN release_days USING (release_day)),
final AS (
    SELECT * FROM in_range QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
fetches AS (
    SELECT DISTINCT release_day, fetch_id,
        fetch_id IN (SELECT fetch_id FROM failed WHERE entity = 'games') AS has_failed
    FROM game_pages
)
SELECT release_day,
    (SELECT count(*) FROM fetches WHERE release_day = days.release_day AND NOT has_failed) AS fetches_loaded,
    (SELECT count(*) FROM fetches WHERE release_day = days.release_day AND has_failed) AS fetches_failed,
    (SELECT count(*) FROM in_range WHERE release_day = days.release_day) AS records_loaded,
    (SELECT count(*) FROM final WHERE release_day = days.release_day) AS game_count
FROM release_days AS days
