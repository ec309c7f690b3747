WITH ${pages},
${violations}
SELECT * EXCLUDE (entity) FROM violations WHERE entity = 'games'
