"""Column-level functions: pure `Column -> Column` expressions."""
