"""Flight models, the daily job that builds and validates them, and downstream reports."""
