"""DuckDB reference queries over the source tables, used by tests to verify lineage results."""

from martkit.plans.runs.duckdb_sql import RUN_LINEAGE, VALID_EVENTS

TABLE_NODES = """
SELECT * FROM model_nodes WHERE resource_type IN ('model', 'source') AND fqn IS NOT NULL"""

NAMED_RELATIONS = """
SELECT *, concat_ws('.', 'demo_postgres', database_name, schema_name, table_name) AS fqn
FROM db_relations JOIN db_schemas USING (namespace_id)"""

EDGES = f"""
SELECT DISTINCT u.fqn AS upstream, m.fqn AS downstream
FROM (SELECT fqn, unnest(depends_on) AS node_id FROM model_nodes WHERE resource_type = 'model') m
JOIN ({TABLE_NODES}) u USING (node_id)
WHERE u.fqn != m.fqn"""

# `walks` holds the shortest path length between tables, including self-pairs for tables in a cycle.
_GRAPH_CTES = f"""
WITH RECURSIVE edges AS ({EDGES}), declared AS (SELECT DISTINCT fqn FROM ({TABLE_NODES})),
walks(upstream, downstream, depth) USING KEY (upstream, downstream) AS (
    SELECT upstream, downstream, 1 FROM edges
    UNION ALL
    SELECT DISTINCT w.upstream, e.downstream, w.depth + 1
    FROM walks w JOIN edges e ON e.upstream = w.downstream
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.walks k
        WHERE k.upstream = w.upstream AND k.downstream = e.downstream)),
blocked_tables AS (
    SELECT DISTINCT downstream AS fqn FROM walks
    WHERE upstream IN (SELECT upstream FROM walks WHERE upstream = downstream))"""

TRANSITIVE_CLOSURE = f"{_GRAPH_CTES} SELECT * FROM walks WHERE upstream != downstream"

BUILD_ORDER = f"""{_GRAPH_CTES},
levels(fqn, level) AS (
    SELECT fqn, 0 FROM declared ANTI JOIN blocked_tables USING (fqn)
    UNION
    SELECT downstream, level + 1 FROM levels JOIN edges ON upstream = fqn
    WHERE downstream NOT IN (SELECT fqn FROM blocked_tables))
SELECT fqn, max(level) AS build_level, max(level) IS NULL AS blocked
FROM declared LEFT JOIN levels USING (fqn) GROUP BY 1"""

CRITICAL_PATH = f"""{_GRAPH_CTES},
timed AS (
    SELECT unnest(list_distinct(flatten(list(outputs)))) AS fqn,
        epoch_us(max(event_time) FILTER (event_type = 'COMPLETE'))
            - epoch_us(min(event_time) FILTER (event_type = 'START')) AS micros
    FROM ({VALID_EVENTS}) GROUP BY job_namespace, job_name, run_id),
builds AS (
    SELECT fqn, coalesce(avg(micros) FILTER (micros >= 0) / 1e6, 0) AS build_seconds
    FROM declared LEFT JOIN timed USING (fqn) GROUP BY 1),
ready(fqn, seconds) AS (
    SELECT fqn, build_seconds FROM builds ANTI JOIN blocked_tables USING (fqn)
    UNION
    SELECT b.fqn, r.seconds + b.build_seconds
    FROM ready r JOIN edges ON upstream = r.fqn JOIN builds b ON b.fqn = downstream
    WHERE downstream NOT IN (SELECT fqn FROM blocked_tables))
SELECT fqn, build_seconds, max(seconds) AS ready_seconds
FROM builds LEFT JOIN ready USING (fqn) GROUP BY 1, 2"""

CYCLES = f"""{_GRAPH_CTES}
SELECT a.upstream AS fqn, min(a.downstream) AS cycle_id, count(*) AS cycle_size
FROM walks a JOIN walks b ON a.upstream = b.downstream AND a.downstream = b.upstream GROUP BY 1"""

CONNECTED_COMPONENTS = f"""{_GRAPH_CTES},
links(a, b) AS (SELECT * FROM edges UNION SELECT downstream, upstream FROM edges),
labels(fqn, label) USING KEY (fqn) AS (
    SELECT fqn, fqn FROM declared
    UNION ALL
    SELECT b, min(l.label)
    FROM labels l JOIN links ON a = l.fqn JOIN recurring.labels k ON k.fqn = b
    WHERE l.label < k.label GROUP BY b)
SELECT fqn, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels"""

TABLE_IMPORTANCE = f"""{_GRAPH_CTES},
size AS (SELECT count(*) AS n FROM declared),
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY downstream) AS share FROM edges),
scores(step, fqn, score) AS (
    SELECT 0, fqn, 1 / (SELECT n FROM size) FROM declared
    UNION ALL
    SELECT step + 1, fqn, 0.85 * coalesce(received, 0) + (0.15 + 0.85 * (
        SELECT coalesce(sum(score), 0) FROM scores WHERE fqn NOT IN (SELECT downstream FROM edges)
    )) / (SELECT n FROM size)
    FROM scores LEFT JOIN (
        SELECT upstream, sum(score * share) AS received
        FROM scores JOIN shares ON downstream = fqn GROUP BY 1) ON upstream = fqn
    WHERE step < 20)
SELECT fqn, score FROM scores WHERE step = 20"""

PII_PROPAGATION = f"""{_GRAPH_CTES},
flags AS (SELECT fqn, bool_or(meta.contains_pii) AS declared_pii FROM ({TABLE_NODES}) GROUP BY 1),
reached AS (
    SELECT fqn, 0 AS distance, fqn AS nearest_origin FROM flags WHERE declared_pii
    UNION ALL
    SELECT downstream, depth, upstream FROM walks JOIN flags ON fqn = upstream WHERE declared_pii)
SELECT * FROM reached JOIN flags USING (fqn)
QUALIFY row_number() OVER (PARTITION BY fqn ORDER BY distance, nearest_origin) = 1"""

MISSING_TABLE_IMPACT = f"""{_GRAPH_CTES}
SELECT m.fqn, count(DISTINCT downstream) AS affected_count, coalesce(max(depth), 0) AS max_depth,
    list_sort(list_distinct(list(nullif(n.meta.owner, '')))) AS owners
FROM (SELECT fqn FROM declared EXCEPT SELECT fqn FROM ({NAMED_RELATIONS})) m
LEFT JOIN walks ON upstream = m.fqn AND downstream != m.fqn
LEFT JOIN ({TABLE_NODES}) n ON n.fqn = downstream
GROUP BY 1"""

LINEAGE_DRIFT = f"""
WITH written AS (SELECT inputs, unnest(outputs) AS downstream FROM ({RUN_LINEAGE})),
pairs AS (
    SELECT upstream, downstream, true AS is_declared FROM ({EDGES})
    UNION ALL SELECT unnest(inputs), downstream, false FROM written)
SELECT upstream, downstream,
    CASE WHEN bool_and(is_declared) THEN 'declared_only'
        WHEN bool_or(is_declared) THEN 'both' ELSE 'observed_only' END AS presence,
    count(*) FILTER (NOT is_declared) AS run_count
FROM pairs WHERE upstream != downstream AND downstream IN (SELECT downstream FROM written)
GROUP BY 1, 2"""
