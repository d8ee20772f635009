"""DuckDB reference queries over `dump_lines` that tests compare the dump jobs against."""

_COPY_HEADER_PATTERN = r"COPY (\S+\.\S+) \((.+)\) FROM stdin;"
_TYPE_PATTERNS = {
    "BIGINT": r"-?[0-9]+",
    "BOOLEAN": r"[tf]",
    "DECIMAL(10, 2)": r"-?[0-9]{1,8}(\.[0-9]{1,2})?",
    "TIMESTAMPTZ": (
        r"[1-9]\d{3}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?[+-]\d\d(:[0-5]\d)?"
    ),
}
_FLIGHT_TYPES = {
    "flight_id": "BIGINT",
    "route_no": "VARCHAR",
    "status": "VARCHAR",
    "scheduled_departure": "TIMESTAMPTZ",
    "scheduled_arrival": "TIMESTAMPTZ",
    "actual_departure": "TIMESTAMPTZ",
    "actual_arrival": "TIMESTAMPTZ",
}
_TICKET_TYPES = {
    "ticket_no": "VARCHAR",
    "flight_id": "BIGINT",
    "passenger_name": "VARCHAR",
    "outbound": "BOOLEAN",
    "price": "DECIMAL(10, 2)",
    "remark": "VARCHAR",
}

# Tag each line with its block's COPY header: the first header after the last end-of-data marker.
_CLASSIFIED_LINES = rf"""(
    SELECT *, line_no = opened_at AS is_header, coalesce(line_no > opened_at, false) AS is_data,
        regexp_extract(header, '{_COPY_HEADER_PATTERN}', 1) AS table_name
    FROM (
        SELECT *, min(line_no) FILTER (looks_like_header) OVER segment AS opened_at,
            arg_min(line_text, line_no) FILTER (looks_like_header) OVER segment AS header
        FROM (
            SELECT *, regexp_full_match(line_text, '{_COPY_HEADER_PATTERN}') AS looks_like_header,
                count(*) FILTER (line_text = '\.') OVER so_far AS ends,
                starts_with(first_value(line_text) OVER so_far, 'PGDMP') AS is_binary
            FROM dump_lines WINDOW so_far AS (PARTITION BY dump_id ORDER BY line_no))
        WINDOW segment AS (PARTITION BY dump_id, ends)))"""


def _cast_field_sql(field_sql: str, data_type: str) -> str:
    if data_type != "VARCHAR":
        is_valid_sql = f"regexp_full_match({field_sql}, '{_TYPE_PATTERNS[data_type]}')"
        return f"TRY_CAST(CASE WHEN {is_valid_sql} THEN {field_sql} END AS {data_type})"
    return rf"""array_to_string(list_transform(regexp_extract_all({field_sql}, '\\.?|[^\\]+'),
        lambda piece: CASE piece WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10)
            WHEN '\r' THEN chr(13) WHEN '\b' THEN chr(8) WHEN '\f' THEN chr(12)
            WHEN '\v' THEN chr(11) WHEN '\\' THEN '\' ELSE piece END), '')"""


def _validate_lines_sql(table_name: str, column_types: dict[str, str]) -> str:
    raw_exprs = [
        rf"nullif(fields[list_position(names, '{name}')], '\N') AS raw_{name}"
        for name in column_types
    ]
    cast_exprs = [
        f"{_cast_field_sql(f'raw_{name}', dtype)} AS {name}"
        for name, dtype in column_types.items()
    ]
    invalid_conditions = [
        f"(raw_{name} IS NOT NULL AND {name} IS NULL)" for name in column_types
    ]
    return f"""(
        SELECT *, CASE WHEN len(fields) != len(names) THEN 'field_count'
            WHEN {" OR ".join(invalid_conditions)} THEN 'bad_value' END AS reason
        FROM (SELECT *, {", ".join(cast_exprs)} FROM (SELECT *, {", ".join(raw_exprs)} FROM (
            SELECT *, string_split(line_text, chr(9)) AS fields,
                string_split(
                    replace(regexp_extract(header, '{_COPY_HEADER_PATTERN}', 2), 'flight_no', 'route_no'), ', '
                ) AS names
            FROM {_CLASSIFIED_LINES} WHERE is_data AND NOT is_binary AND table_name = '{table_name}'))))"""


_FLIGHT_LINES = _validate_lines_sql("bookings.flights", _FLIGHT_TYPES)
_TICKET_LINES = _validate_lines_sql("bookings.tickets", _TICKET_TYPES)

LOADED_FLIGHTS = f"""
SELECT dump_id, {", ".join(_FLIGHT_TYPES)} FROM {_FLIGHT_LINES} WHERE reason IS NULL"""

LOADED_TICKETS = f"""
SELECT dump_id, {", ".join(_TICKET_TYPES)} FROM {_TICKET_LINES} WHERE reason IS NULL"""

TYPED_ROWS = f"""
SELECT 'bookings.flights' AS table_name, * FROM ({LOADED_FLIGHTS})
UNION ALL BY NAME SELECT 'bookings.tickets' AS table_name, * FROM ({LOADED_TICKETS})"""

REJECTED_LINES = f"""
SELECT dump_id, table_name, line_text AS raw_line, reason
FROM (SELECT * FROM {_FLIGHT_LINES} UNION ALL BY NAME SELECT * FROM {_TICKET_LINES})
WHERE reason IS NOT NULL"""

RESTORE_COUNTS = f"""
WITH totals AS (
    SELECT dump_id, table_name, count(*) FILTER (is_data) AS n,
        table_name IN ('bookings.flights', 'bookings.tickets') AS declared
    FROM {_CLASSIFIED_LINES} WHERE (is_header OR is_data) AND NOT is_binary GROUP BY 1, 2),
rejects AS (SELECT dump_id, table_name, count(*) AS bad FROM ({REJECTED_LINES}) GROUP BY 1, 2)
SELECT dump_id, table_name, if(declared, n - coalesce(bad, 0), 0) AS loaded_rows,
    coalesce(bad, 0) AS rejected_rows, if(declared, 0, n) AS skipped_rows
FROM totals LEFT JOIN rejects USING (dump_id, table_name)"""

PREFLIGHT_REPORT = f"""
SELECT dump_id, if(is_binary, 'custom', 'plain') AS dump_format, count(*) AS line_count,
    if(is_binary, NULL, count(*) FILTER (is_header)) AS block_count,
    if(is_binary, NULL, count(*) FILTER (is_data)) AS data_lines,
    if(is_binary, NULL, arg_max(opened_at IS NOT NULL, line_no)) AS cut_off
FROM {_CLASSIFIED_LINES} GROUP BY dump_id, is_binary"""

RECONCILIATION = f"""
WITH verdicts AS (
    SELECT dump_id, CASE WHEN flight_id IS NULL THEN 'without_id'
        WHEN NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = d.flight_id) THEN 'absent'
        WHEN EXISTS (SELECT 1 FROM flights f WHERE
            {" AND ".join(f"f.{name} IS NOT DISTINCT FROM d.{name}" for name in _FLIGHT_TYPES)})
            THEN 'identical'
        ELSE 'different' END AS verdict
    FROM ({LOADED_FLIGHTS}) d)
SELECT dump_id, count(*) AS dump_rows, count(*) FILTER (verdict = 'identical') AS identical,
    count(*) FILTER (verdict = 'different') AS different,
    count(*) FILTER (verdict = 'absent') AS not_in_table,
    count(*) FILTER (verdict = 'without_id') AS without_id
FROM verdicts GROUP BY 1"""
