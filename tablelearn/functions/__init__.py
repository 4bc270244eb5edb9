"""Column-expression helpers: keyed randomness and guarded arithmetic."""
