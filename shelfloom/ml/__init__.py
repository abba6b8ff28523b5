"""Models: word vectors, similarity search, category encoding, PCA and regression trees."""
