sum(rating)::DOUBLE / count(rating)
