count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
