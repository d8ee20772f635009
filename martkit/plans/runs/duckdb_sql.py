"""DuckDB reference SQL for the run reports, run on the source tables to get expected test results."""

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
)
_RUN_KEY = "job_namespace, job_name, run_id"
_DURATION_SECONDS = "(epoch_us(ended_at) - epoch_us(started_at)) / 1e6"
_AS_OF = "TIMESTAMPTZ '2026-08-15 06:00:00+00'"


def _build_datasets_sql(field: str) -> str:
    return f"""list_filter(
        list_transform(json_extract(doc, '$.{field}[*]'), lambda e:
            json_extract_string(e, '$.namespace') || '.' || json_extract_string(e, '$.name')),
        lambda name: name IS NOT NULL) AS {field}"""


VALID_EVENTS = f"""
SELECT json_extract_string(doc, '$.job.namespace') AS job_namespace,
    json_extract_string(doc, '$.job.name') AS job_name,
    json_extract_string(doc, '$.run.runId') AS run_id,
    json_extract_string(doc, '$.eventType') AS event_type,
    TRY_CAST(json_extract_string(doc, '$.eventTime') AS TIMESTAMPTZ) AS event_time,
    {_build_datasets_sql("inputs")}, {_build_datasets_sql("outputs")}
FROM (SELECT CASE WHEN json_valid(payload) THEN payload END AS doc FROM run_events)
WHERE json_type(doc, '$.job.namespace') = 'VARCHAR' AND json_type(doc, '$.job.name') = 'VARCHAR'
    AND json_type(doc, '$.run.runId') = 'VARCHAR' AND json_type(doc, '$.eventType') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(doc, '$.eventTime'), '{_ISO_TIMESTAMP_PATTERN}')
    AND event_time IS NOT NULL"""

RUN_LINEAGE = f"""
WITH valid AS ({VALID_EVENTS}),
endings AS (
    SELECT {_RUN_KEY}, event_type AS ending, event_time AS ended_at
    FROM valid WHERE event_type IN ('COMPLETE', 'FAIL', 'ABORT')
    QUALIFY row_number() OVER (PARTITION BY {_RUN_KEY}
        ORDER BY event_time DESC, list_position(['FAIL', 'ABORT', 'COMPLETE'], event_type)) = 1)
SELECT {_RUN_KEY}, coalesce(ending, 'RUNNING') AS state,
    min(event_time) FILTER (event_type = 'START') AS started_at, ended_at,
    list_sort(list_distinct(flatten(list(inputs)))) AS inputs,
    list_sort(list_distinct(flatten(list(outputs)))) AS outputs
FROM valid LEFT JOIN endings USING ({_RUN_KEY})
GROUP BY {_RUN_KEY}, ending, ended_at"""

DAILY_RUN_COUNTS = f"""
SELECT strftime(timezone('UTC', started_at), '%Y-%m-%d') AS run_date, state, count(*) AS run_count,
    count(DISTINCT [job_namespace, job_name]) AS job_count
FROM ({RUN_LINEAGE}) GROUP BY 1, 2"""

JOB_RELIABILITY = f"""
SELECT job_namespace, job_name, count(*) AS run_count,
    count(*) FILTER (state = 'COMPLETE') AS completed, count(*) FILTER (state = 'FAIL') AS failed,
    count(*) FILTER (state = 'ABORT') AS aborted, count(*) FILTER (state = 'RUNNING') AS running,
    avg({_DURATION_SECONDS}) FILTER (state = 'COMPLETE' AND started_at <= ended_at) AS avg_seconds,
    last_success_at,
    count(*) FILTER (state = 'FAIL' AND coalesce(ended_at > last_success_at, true))
        AS failures_since
FROM (
    SELECT *, max(ended_at) FILTER (state = 'COMPLETE') OVER (PARTITION BY job_namespace, job_name)
        AS last_success_at
    FROM ({RUN_LINEAGE}))
GROUP BY job_namespace, job_name, last_success_at"""

SLOW_RUNS = f"""
SELECT {_RUN_KEY}, micros / 1e6 AS run_seconds, median(micros) OVER job / 1e6 AS median_seconds
FROM (SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS micros FROM ({RUN_LINEAGE}))
WHERE state = 'COMPLETE' AND micros >= 0
WINDOW job AS (PARTITION BY job_namespace, job_name)
QUALIFY count(*) OVER job >= 5 AND micros > 3 * median(micros) OVER job"""

STALE_INPUT_RUNS = f"""
WITH runs AS ({RUN_LINEAGE}),
latest AS (
    SELECT r.job_namespace, r.job_name, r.run_id, r.dataset, w.run_id AS writer_run_id,
        CASE WHEN w.ended_at IS NULL OR w.ended_at > r.started_at THEN 'unfinished'
            WHEN w.state != 'COMPLETE' THEN 'failed' END AS problem
    FROM (SELECT *, unnest(inputs) AS dataset FROM runs) r
    JOIN (SELECT *, unnest(outputs) AS dataset FROM runs) w
        ON w.dataset = r.dataset AND w.started_at < r.started_at
    QUALIFY row_number() OVER (PARTITION BY r.job_namespace, r.job_name, r.run_id, r.dataset
        ORDER BY w.started_at DESC, w.run_id DESC, w.job_namespace DESC, w.job_name DESC) = 1)
SELECT * FROM latest WHERE problem IS NOT NULL"""

TABLE_FRESHNESS = f"""
WITH builds AS (
    SELECT unnest(outputs) AS fqn, event_time FROM ({VALID_EVENTS})
    WHERE event_type = 'COMPLETE' AND event_time <= {_AS_OF})
SELECT fqn, owner_name, max(event_time) AS last_built_at,
    CASE WHEN last_built_at IS NULL THEN 'unknown'
        WHEN last_built_at < {_AS_OF} - INTERVAL 24 HOUR THEN 'stale' ELSE 'fresh' END AS freshness
FROM catalog_entities LEFT JOIN builds USING (fqn) WHERE NOT deleted GROUP BY 1, 2"""
