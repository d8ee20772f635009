"""Table-backed data catalog: ingestion, documentation, audits, search and storage."""
