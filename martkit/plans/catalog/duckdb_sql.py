"""DuckDB reference queries over the source tables, used by tests to verify the catalog results."""

from martkit.plans.lineage.duckdb_sql import NAMED_RELATIONS, TABLE_NODES
from martkit.plans.runs.duckdb_sql import VALID_EVENTS

IN_SCANNED_SCHEMA = "schema_name IN ('bookings', 'public_staging', 'public_marts')"
IN_USER_SCHEMA = "schema_name NOT IN ('pg_catalog', 'information_schema')"

_SCANNED_RELATIONS = f"SELECT * FROM ({NAMED_RELATIONS}) WHERE kind IN ('r', 'v') AND {IN_SCANNED_SCHEMA}"
_PRIMARY_NODES = f"{TABLE_NODES} QUALIFY node_id = min(node_id) OVER (PARTITION BY fqn)"


def _deduplicate_columns_sql(table: str, array_col: str) -> str:
    return f"""(
        SELECT fqn, c.column_name, c
        FROM (SELECT fqn, unnest({array_col}) AS c, generate_subscripts({array_col}, 1) AS i
            FROM {table})
        WHERE c.column_name IS NOT NULL
        QUALIFY i = min(i) OVER (PARTITION BY fqn, c.column_name))"""


def document_entries_sql(json_col: str, table: str = "model_artifacts") -> str:
    """Build a subquery returning `project_name`, `node_id` and `node` per entry in `json_col`."""
    entries_sql = " || ".join(
        f"""coalesce(map_entries(json_transform(
            json_extract(doc, '$.{section}'), '"MAP(VARCHAR, JSON)"')), [])"""
        for section in ("nodes", "sources")
    )
    return f"""(
        SELECT project_name, entry.key AS node_id, entry.value AS node
        FROM (SELECT project_name, unnest({entries_sql}) AS entry FROM (
            SELECT project_name, CASE WHEN json_valid({json_col}) THEN {json_col} END AS doc
            FROM {table})))"""


def document_state_sql(json_col: str) -> str:
    return f"""CASE WHEN {json_col} IS NULL THEN 'missing'
        WHEN json_type(CASE WHEN json_valid({json_col}) THEN {json_col} END) = 'OBJECT' THEN 'ok'
        ELSE 'malformed' END"""


def format_size_sql(n_bytes: str) -> str:
    """Build a SQL expression that formats a byte count as an integer with a unit."""
    size_by_unit = {
        unit: f"((CAST({n_bytes} AS HUGEINT) + {1024**power // 2}) // {1024**power})"
        for power, unit in enumerate(("bytes", "kB", "MB", "GB", "TB", "PB"))
    }
    when_clauses = " ".join(
        f"WHEN {size} < 10240 THEN {size} || ' {unit}'"
        for unit, size in size_by_unit.items()
    )
    return f"CASE {when_clauses} END"


ROUNDED_ROW_ESTIMATE = "TRY_CAST(round_even(est_rows, 0) AS BIGINT)"

RELATIONS_WITH_SIZES = f"""
SELECT r.*, coalesce(n, 0) AS file_count, CAST(coalesce(bytes, 0) AS BIGINT) AS total_bytes
FROM ({NAMED_RELATIONS}) r LEFT JOIN (
    SELECT relation_id, count(*) AS n, sum(file_bytes) AS bytes FROM relation_files GROUP BY 1
) USING (relation_id)"""

SCANNED_ENTITIES = f"""
SELECT fqn, database_name, schema_name, table_name, kind, description,
    coalesce(column_list, []) AS column_list
FROM ({_SCANNED_RELATIONS}) LEFT JOIN (
    SELECT relation_id,
        list(struct_pack(ordinal, column_name, data_type, description)
            ORDER BY ordinal, column_name) AS column_list
    FROM db_columns GROUP BY 1) USING (relation_id)"""

CATALOG_AFTER_SCAN = f"""
WITH scanned AS ({SCANNED_ENTITIES}),
missed AS (
    SELECT e.*, NOT deleted AND {IN_SCANNED_SCHEMA} AND namespace_id IS NOT NULL AS vanished
    FROM catalog_entities e LEFT JOIN db_schemas USING (database_name, schema_name)
    WHERE fqn NOT IN (SELECT fqn FROM scanned))
SELECT s.* EXCLUDE (column_list), false AS deleted, s.column_list, owner_name, contains_pii,
    refresh_schedule,
    CASE e.deleted WHEN true THEN 'restored' WHEN false THEN 'refreshed' ELSE 'added' END AS action
FROM scanned s LEFT JOIN catalog_entities e ON e.fqn = s.fqn
UNION ALL BY NAME
SELECT * EXCLUDE (vanished) REPLACE (deleted OR vanished AS deleted),
    if(vanished, 'vanished', 'kept') AS action
FROM missed"""

ARTIFACT_STATES = f"""
WITH declared AS (
    SELECT m.project_name, m.node_id, json_extract_string(m.node, '$.resource_type') AS kind,
        c.node_id IS NULL AS unbuilt
    FROM {document_entries_sql("manifest_json")} m
    LEFT JOIN (SELECT DISTINCT project_name, node_id FROM {document_entries_sql("catalog_json")}) c
        ON c.project_name = m.project_name AND c.node_id = m.node_id),
states AS (
    SELECT project_name, {document_state_sql("manifest_json")} AS manifest_state,
        {document_state_sql("catalog_json")} AS catalog_state, manifest_state = 'ok' AS readable
    FROM model_artifacts)
SELECT project_name, manifest_state, catalog_state,
    CAST(if(readable, count(*) FILTER (kind = 'model'), NULL) AS INTEGER) AS model_count,
    CAST(if(readable, count(*) FILTER (kind = 'source'), NULL) AS INTEGER) AS source_count,
    CAST(if(readable, count(*) FILTER (kind = 'test'), NULL) AS INTEGER) AS test_count,
    CASE WHEN readable AND catalog_state = 'ok' THEN list_sort(list_distinct(
        list(if(unbuilt AND kind IN ('model', 'source'), node_id, NULL)))) END AS unbuilt_nodes
FROM states LEFT JOIN declared USING (project_name)
GROUP BY project_name, manifest_state, catalog_state, readable"""

GENERATED_DOCS = f"""
SELECT project_name, node_id, if(kind = 'r', 'BASE TABLE', 'VIEW') AS relation_type, column_name,
    ordinal, data_type, c.description AS column_comment
FROM ({TABLE_NODES}) JOIN ({NAMED_RELATIONS}) USING (fqn) LEFT JOIN db_columns c USING (relation_id)
WHERE kind IN ('r', 'v')"""

DESCRIPTION_PREVIEW = f"""
WITH nodes AS ({_PRIMARY_NODES}),
subjects AS (
    SELECT fqn, 'table' AS scope, NULL AS column_name, e.description AS old, n.description AS doc
    FROM catalog_entities e LEFT JOIN nodes n USING (fqn)
    UNION ALL
    SELECT e.fqn, 'column', e.c.column_name, e.c.description, d.c.description
    FROM (SELECT fqn, unnest(column_list) AS c FROM catalog_entities) e
    LEFT JOIN {_deduplicate_columns_sql("nodes", "column_docs")} d
        ON d.fqn = e.fqn AND d.column_name = e.c.column_name
    WHERE e.c IS NOT NULL)
SELECT fqn, scope, column_name, if(doc != '', doc, old) AS overwritten,
    if(doc != '' AND coalesce(old, '') = '', doc, old) AS filled
FROM subjects"""

DECLARED_TAGS = f"""
SELECT DISTINCT fqn, column_name, 'dbt_tags.' || name AS tag
FROM (
    SELECT fqn, NULL AS column_name, unnest(tags) AS name FROM ({TABLE_NODES})
    UNION ALL
    SELECT fqn, c.column_name, unnest(c.tags)
    FROM (SELECT fqn, unnest(column_docs) AS c FROM ({TABLE_NODES}))
    WHERE c.column_name IS NOT NULL)
WHERE name != ''"""

DECLARED_OWNERSHIP = f"""
SELECT fqn, node_id, if(meta.owner != '', meta.owner, e.owner_name) AS owner_name,
    coalesce(meta.contains_pii, e.contains_pii) AS contains_pii,
    if(meta.refresh_schedule != '', meta.refresh_schedule, e.refresh_schedule) AS refresh_schedule
FROM catalog_entities e LEFT JOIN ({_PRIMARY_NODES}) USING (fqn)"""

DATA_DICTIONARY = f"""
WITH nodes AS ({_PRIMARY_NODES}), live AS (SELECT * FROM catalog_entities WHERE NOT deleted)
SELECT fqn, column_name, p.c.data_type,
    if(d.c.description != '', d.c.description, p.c.description) AS description,
    CASE WHEN p.c IS NULL THEN 'documented_only' WHEN d.c IS NULL THEN 'physical_only'
        ELSE 'both' END AS presence
FROM {_deduplicate_columns_sql("live", "column_list")} p
FULL JOIN {_deduplicate_columns_sql("nodes", "column_docs")} d USING (fqn, column_name)"""

SCHEMA_DRIFT = f"""
WITH known AS (
    SELECT fqn, relation_id, column_list FROM ({_SCANNED_RELATIONS}) JOIN catalog_entities USING (fqn))
SELECT fqn, column_name,
    CASE WHEN o.c IS NULL THEN 'added' WHEN n.ordinal IS NULL THEN 'dropped'
        WHEN o.c.data_type IS DISTINCT FROM n.data_type THEN 'retyped' ELSE 'moved' END AS drift,
    o.c.data_type AS old_type, n.data_type AS new_type,
    o.c.ordinal AS old_ordinal, n.ordinal AS new_ordinal
FROM {_deduplicate_columns_sql("known", "column_list")} o
FULL JOIN (SELECT * FROM known JOIN db_columns USING (relation_id)) n USING (fqn, column_name)
WHERE NOT coalesce(o.c.data_type = n.data_type AND o.c.ordinal = n.ordinal, false)"""

_COLUMN_SET = """list_sort(list_distinct(list_transform(column_list,
    lambda c: length(c.column_name) || ':' || c.column_name || c.data_type))) AS column_set"""

RENAME_CANDIDATES = f"""
WITH scanned AS (SELECT *, {_COLUMN_SET} FROM ({SCANNED_ENTITIES})),
known AS (SELECT *, {_COLUMN_SET} FROM catalog_entities)
SELECT k.fqn AS old_fqn, s.fqn AS new_fqn, CAST(len(column_set) AS INTEGER) AS column_count
FROM known k JOIN scanned s USING (database_name, schema_name, kind, column_set)
WHERE NOT deleted AND len(column_set) > 0
    AND k.fqn NOT IN (SELECT fqn FROM scanned) AND s.fqn NOT IN (SELECT fqn FROM known)"""

DOCUMENTATION_COVERAGE = r"""
SELECT *, described_columns / nullif(column_count, 0) AS column_coverage
FROM (
    SELECT database_name, schema_name, count(*) AS table_count,
        count(*) FILTER (regexp_matches(description, '[^ \t\r\n]')) AS described_tables,
        count(*) FILTER (regexp_matches(owner_name, '[^ \t\r\n]')) AS owned_tables,
        count(*) FILTER (contains_pii) AS pii_tables,
        CAST(coalesce(sum(len(list_filter(column_list, lambda c: c IS NOT NULL))), 0) AS BIGINT)
            AS column_count,
        CAST(coalesce(sum(len(list_filter(
            column_list, lambda c: regexp_matches(c.description, '[^ \t\r\n]')))), 0) AS BIGINT)
            AS described_columns
    FROM catalog_entities WHERE NOT deleted GROUP BY 1, 2)"""

TEST_COVERAGE = """
SELECT project_name, count(DISTINCT node_id) AS node_count,
    count(DISTINCT node_id) FILTER (test_id IS NOT NULL) AS tested_count,
    count(DISTINCT test_id) AS test_count,
    list_sort(list_distinct(list(if(test_id IS NULL, node_id, NULL)))) AS untested_nodes
FROM model_nodes LEFT JOIN (
    SELECT node_id AS test_id, unnest(depends_on) AS subject
    FROM model_nodes WHERE resource_type = 'test') ON subject = node_id
WHERE resource_type IN ('model', 'source') GROUP BY 1"""


def _foreign_key_check_sql(
    check_name: str, child_keys_sql: str, parent_keys_sql: str
) -> str:
    return f"""
        SELECT '{check_name}' AS check_name, count(l.k) AS checked,
            count(l.k) FILTER (t.k IS NULL) AS failures,
            count(DISTINCT l.k) FILTER (t.k IS NULL) AS missing_keys
        FROM (SELECT {child_keys_sql}) l(k) LEFT JOIN (SELECT {parent_keys_sql}) t(k) ON l.k = t.k"""


REFERENTIAL_INTEGRITY = " UNION ALL ".join(
    _foreign_key_check_sql(*check)
    for check in (
        (
            "relation_schema",
            "namespace_id FROM db_relations",
            "namespace_id FROM db_schemas",
        ),
        (
            "column_relation",
            "relation_id FROM db_columns",
            "relation_id FROM db_relations",
        ),
        (
            "file_relation",
            "relation_id FROM relation_files",
            "relation_id FROM db_relations",
        ),
        (
            "node_dependency",
            "unnest(list_distinct(depends_on)) FROM model_nodes",
            "node_id FROM model_nodes",
        ),
        (
            "node_entity",
            f"fqn FROM ({TABLE_NODES})",
            "fqn FROM catalog_entities WHERE NOT deleted",
        ),
    )
)

FLIGHT_DELAY_SEARCH = r"""
WITH live AS (SELECT * FROM catalog_entities WHERE NOT deleted),
live_columns AS (SELECT fqn, unnest(column_list) AS c FROM live),
texts(fqn, weight, content) AS (
    SELECT fqn, 3, table_name FROM live UNION ALL SELECT fqn, 2, c.column_name FROM live_columns
    UNION ALL SELECT fqn, 1, description FROM live
    UNION ALL SELECT fqn, 1, c.description FROM live_columns),
found AS (
    SELECT DISTINCT fqn, weight, lower(unnest(regexp_extract_all(content, '[\p{L}\p{N}]+'))) AS word
    FROM texts)
SELECT fqn, CAST(sum(weight) AS INTEGER) AS score FROM found WHERE word IN ('flight', 'delay')
GROUP BY 1 HAVING count(DISTINCT word) = 2"""

LARGEST_TABLES = f"""
SELECT database_name, CAST(row_number() OVER (
        PARTITION BY database_name ORDER BY total_bytes DESC, relation_id) AS INTEGER) AS size_rank,
    schema_name, table_name, total_bytes, {format_size_sql("total_bytes")} AS size,
    {ROUNDED_ROW_ESTIMATE} AS est_rows
FROM ({RELATIONS_WITH_SIZES}) WHERE kind = 'r' AND {IN_USER_SCHEMA} QUALIFY size_rank <= 10"""

STORAGE_ROLLUP = f"""
SELECT CASE WHEN database_name IS NULL THEN 'total' WHEN schema_name IS NULL THEN 'database'
        ELSE 'schema' END AS grain,
    database_name, schema_name, count(*) AS relation_count,
    CAST(sum(file_count) AS BIGINT) AS file_count, CAST(sum(total_bytes) AS BIGINT) AS total_bytes
FROM ({RELATIONS_WITH_SIZES}) WHERE {IN_USER_SCHEMA}
GROUP BY ROLLUP (database_name, schema_name) HAVING count(*) > 0"""

UNUSED_TABLES = f"""
WITH used AS (
    SELECT fqn FROM ({TABLE_NODES}) WHERE node_id IN (
        SELECT unnest(depends_on) FROM model_nodes WHERE resource_type = 'model')
    UNION SELECT unnest(inputs) FROM ({VALID_EVENTS}))
SELECT relation_id, fqn, total_bytes FROM ({RELATIONS_WITH_SIZES}) ANTI JOIN used USING (fqn)
WHERE kind = 'r' AND {IN_SCANNED_SCHEMA}"""
