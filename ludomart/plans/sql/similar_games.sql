WITH ${catalog},
${game_pairs}
SELECT game_a, game_b, shared::INT AS shared_tags, shared / either AS similarity
FROM game_pairs WHERE shared * 5 >= either * 4
