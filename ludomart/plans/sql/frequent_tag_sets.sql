WITH ${catalog},
tagged AS (SELECT count(DISTINCT game_id) AS games FROM game_tags),
threshold AS (SELECT greatest(5, games / 200) AS games FROM tagged),
ones AS MATERIALIZED (
    SELECT game_id, tag_id FROM game_tags QUALIFY count(*) OVER (PARTITION BY tag_id) >= (FROM threshold)
),
twos AS (
    SELECT game_id, [ones.tag_id, more.tag_id] AS ids
    FROM ones JOIN ones AS more USING (game_id) WHERE more.tag_id > ones.tag_id
    QUALIFY count(*) OVER (PARTITION BY ones.tag_id, more.tag_id) >= (FROM threshold)
),
threes AS (
    SELECT game_id, list_append(twos.ids, tag_id) AS ids FROM twos JOIN ones USING (game_id) WHERE tag_id > twos.ids[2]
    QUALIFY count(*) OVER (PARTITION BY twos.ids, tag_id) >= (FROM threshold)
),
fours AS (
    SELECT game_id, list_append(threes.ids, tag_id) AS ids
    FROM threes JOIN ones USING (game_id) WHERE tag_id > threes.ids[3]
    QUALIFY count(*) OVER (PARTITION BY threes.ids, tag_id) >= (FROM threshold)
)
SELECT array_to_string(ids, ',') AS tag_set, len(ids)::INT AS set_size, count(*) AS game_count,
    count(*) / (FROM tagged) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY ids
