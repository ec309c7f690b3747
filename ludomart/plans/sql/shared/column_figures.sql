SELECT {'type': typeof(min(COLUMNS(*))), 'total': count(*), 'filled': count(COLUMNS(*))}
