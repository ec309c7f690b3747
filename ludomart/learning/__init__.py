"""Models trained on the catalog: scores, genres, tag suggestions, segments and themes."""
