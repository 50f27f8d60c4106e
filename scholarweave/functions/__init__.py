"""Column functions: name normalisation, similarity, text and list helpers."""
