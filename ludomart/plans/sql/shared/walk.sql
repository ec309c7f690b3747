-- What each fetch reads if games and tags end at page 20.
capped AS (SELECT unnest(['games', 'tags'])),
${reading}
