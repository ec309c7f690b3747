-- The winning game records as rows of the games table.
typed_games AS (SELECT ${game_columns} FROM winners WHERE entity = 'games')
