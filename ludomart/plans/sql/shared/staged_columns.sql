game_id, name, slug, tba, rating, stores, genres, tags, ratings, playtime, released, platforms,
    metacritic, rating_top, updated_at, ratings_count, reviews_text_count
