"""Column-level functions: text normalization, keys, similarity, MinHash."""
