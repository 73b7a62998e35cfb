"""Generic DataFrame operators: validation, typing, merges, surrogate ids and distributed ranks."""
