"""Category encodings and principal components."""
