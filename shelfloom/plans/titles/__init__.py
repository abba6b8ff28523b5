"""Word vectors, title vectors and similarity search."""
