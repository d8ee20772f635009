"""Jobs and reports, organized by domain.

In each package, `queries` provides `(spark, folder)` entry points that run the package's jobs on a
folder of source tables, and `duckdb_sql` provides independent reference queries for the tests.
"""

from datetime import UTC, datetime

# Default run timestamp for the entry points, fixed so that results are reproducible.
AS_OF = datetime(2026, 8, 15, 6, tzinfo=UTC)
