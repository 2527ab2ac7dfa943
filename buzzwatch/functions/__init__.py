"""Column expressions: text normalization, word matching, ids and ticks."""
