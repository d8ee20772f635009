"""Table-level and column-level lineage, and the analyses built on it."""
