"""DuckDB reference SQL for the listings, run on the source tables to get expected test results."""

from martkit.plans.catalog import duckdb_sql as catalog
from martkit.plans.flights.duckdb_sql import (
    STAGED_FLIGHTS,
    mean_minutes_sql,
    tenths_to_minutes_sql,
    staged,
)
from martkit.plans.lineage.duckdb_sql import NAMED_RELATIONS

_DELAY_MICROS = "(epoch_us(actual_departure) - epoch_us(scheduled_departure))"
_STAGED_BERLIN_TIME = staged(zone="Europe/Berlin")

SOURCE_FLIGHTS = "SELECT * FROM flights"

ACTIVE_FLIGHTS = f"""
SELECT * EXCLUDE (flight_date, departure_hour, tenths, is_active) FROM {staged()} WHERE is_active"""

ACTIVE_FLAGS = f"SELECT flight_id, status, is_active FROM {staged()}"

LATE_FLAGS = """
SELECT flight_id, CASE WHEN actual_departure > scheduled_departure THEN true
    WHEN actual_departure IS NOT NULL THEN false END AS left_late
FROM flights"""

LOCAL_DATES = (
    f"SELECT flight_id, scheduled_departure, flight_date FROM {_STAGED_BERLIN_TIME}"
)

LOCAL_HOURS = (
    f"SELECT flight_id, scheduled_departure, departure_hour FROM {_STAGED_BERLIN_TIME}"
)

PRECISE_DELAYS = f"""
SELECT flight_id,
    CAST(sign({_DELAY_MICROS}) * ((abs({_DELAY_MICROS}) + 30) // 60) * 0.000001 AS DECIMAL(18, 6))
        AS delay_minutes
FROM flights"""

ROUNDED_DELAYS = f"""
SELECT flight_id, {_DELAY_MICROS} AS delay_micros, departure_delay_min FROM ({STAGED_FLIGHTS})"""

FLIGHTS_PER_STATUS = "SELECT status, count(*) AS flight_count FROM flights GROUP BY 1"

STAMPED_STATUS_COUNTS = f"""
SELECT *, TIMESTAMPTZ '2026-08-15 06:00:00+00' AS refreshed_at FROM ({FLIGHTS_PER_STATUS})"""

ACTIVE_FLIGHTS_PER_ROUTE = f"""
SELECT route_no, count(*) FILTER (is_active) AS active_count FROM {staged()} GROUP BY 1"""

MEAN_ACTIVE_DELAY_PER_ROUTE = f"""
SELECT route_no,
    {mean_minutes_sql("sum(tenths) FILTER (is_active)", "count(tenths) FILTER (is_active)")}
        AS avg_delay_min
FROM {staged()} GROUP BY 1"""

WORST_DELAY_PER_DAY = f"""
SELECT flight_date, {tenths_to_minutes_sql("max(tenths)")} AS max_delay_min FROM {staged()} GROUP BY 1"""

DELIVERY_DATES = """
SELECT delivery_id, strftime(timezone('UTC', received_at), '%Y-%m-%d') AS run_date
FROM run_events"""

EMAILS_AS_JSON = (
    "SELECT email, CAST(to_json(email) AS VARCHAR) AS email_json FROM catalog_users"
)

SCANNED_SCHEMAS = f"SELECT * FROM db_schemas WHERE {catalog.IN_SCANNED_SCHEMA}"

RELATION_NAMES = f"""
SELECT relation_id, database_name, schema_name, table_name, kind FROM ({NAMED_RELATIONS})"""

USER_TABLES_AND_VIEWS = f"""
SELECT relation_id, fqn, kind FROM ({NAMED_RELATIONS})
WHERE kind IN ('r', 'v') AND {catalog.IN_USER_SCHEMA}"""

FILE_SIZES = (
    f"SELECT *, {catalog.format_size_sql('file_bytes')} AS size FROM relation_files"
)

ROW_ESTIMATES = (
    f"SELECT relation_id, {catalog.ROUNDED_ROW_ESTIMATE} AS est_rows FROM db_relations"
)

LARGEST_TABLES_OVERALL = f"""
SELECT fqn, total_bytes, {catalog.format_size_sql("total_bytes")} AS size
FROM ({catalog.RELATIONS_WITH_SIZES}) WHERE kind = 'r' AND {catalog.IN_USER_SCHEMA}
ORDER BY total_bytes DESC, relation_id LIMIT 10"""

DECLARED_AND_BUILT_NODES = f"""
SELECT project_name, node_id,
    'demo_postgres.' || (m.node ->> 'database') || '.' || (m.node ->> 'schema') || '.'
        || coalesce(m.node ->> 'alias', m.node ->> 'name') AS fqn,
    CAST(coalesce(len(json_keys(m.node, '$.columns')), 0) AS INTEGER) AS documented_columns,
    CAST(if(c.node_id IS NULL, NULL, coalesce(len(json_keys(c.node, '$.columns')), 0)) AS INTEGER)
        AS built_columns
FROM {catalog.document_entries_sql("manifest_json")} m
LEFT JOIN {catalog.document_entries_sql("catalog_json")} c USING (project_name, node_id)
WHERE (m.node ->> 'resource_type') IN ('model', 'source')"""

UPSERTED_ENTITIES = f"""
SELECT fqn, database_name, schema_name, table_name, kind, description, column_list
FROM ({catalog.CATALOG_AFTER_SCAN})"""

DELETION_FLAGS = (
    f"SELECT fqn, deleted FROM ({catalog.CATALOG_AFTER_SCAN}) WHERE action != 'added'"
)
