"""DuckDB reference queries over the source tables, used as expected results in the flight tests.

DuckDB divides decimals in floating point, so delays are rounded using integer tenths of a minute.
"""

_FLIGHT_COLUMNS = """flight_id, route_no, status, scheduled_departure, scheduled_arrival,
    actual_departure, actual_arrival"""
_DELAY_MICROS = "(epoch_us(actual_departure) - epoch_us(scheduled_departure))"


def tenths_to_minutes_sql(tenths_expr: str) -> str:
    """Return SQL that converts integer tenths of a minute to decimal minutes."""
    return f"CAST(CAST({tenths_expr} AS BIGINT) * 0.1 AS DECIMAL(8, 1))"


def mean_minutes_sql(sum_expr: str, count_expr: str) -> str:
    """Return SQL for the mean of integer tenths, in minutes, rounded half away from zero."""
    return tenths_to_minutes_sql(
        f"sign({sum_expr}) * ((2 * abs({sum_expr}) + {count_expr}) // nullif(2 * {count_expr}, 0))"
    )


def staged(relation: str = "flights", zone: str = "UTC") -> str:
    """Return a subquery of staged flights, with the delay in the `tenths` column."""
    local_time = f"timezone('{zone}', scheduled_departure)"
    return f"""(
        SELECT *, CAST({local_time} AS DATE) AS flight_date,
            CAST(hour({local_time}) AS INTEGER) AS departure_hour,
            sign({_DELAY_MICROS}) * ((abs({_DELAY_MICROS}) + 3000000) // 6000000) AS tenths,
            coalesce(status IN ('Arrived', 'Departed', 'On Time', 'Boarding', 'Scheduled'), false)
                AS is_active
        FROM {relation})"""


_MEASURES = f"""count(*) AS flight_count, count(*) FILTER (is_active) AS active_count,
    {mean_minutes_sql("sum(tenths)", "count(tenths)")} AS avg_delay_min,
    {tenths_to_minutes_sql("max(tenths)")} AS max_delay_min"""


def daily_stats(relation: str = "flights", zone: str = "UTC") -> str:
    """Return the mart query over any relation of flights, without the `refreshed_at` column."""
    return f"SELECT flight_date, status, {_MEASURES} FROM {staged(relation, zone)} GROUP BY 1, 2"


STAGED_FLIGHTS = f"""
SELECT {_FLIGHT_COLUMNS}, flight_date, departure_hour, {tenths_to_minutes_sql("tenths")} AS departure_delay_min,
    is_active
FROM {staged()}"""

DAILY_STATS = daily_stats()

DAILY_MART = f"SELECT *, TIMESTAMPTZ '2026-08-15 06:00:00+00' AS refreshed_at FROM ({DAILY_STATS})"

BERLIN_DAILY_STATS = daily_stats(zone="Europe/Berlin")

NUMBERED_MART = f"""
SELECT row_number() OVER (
    ORDER BY flight_date DESC NULLS FIRST, flight_count DESC, status NULLS LAST) AS row_no, *
FROM ({DAILY_STATS})"""

CHECK_REPORT = f"""
WITH stg AS {staged()}, mart AS ({DAILY_STATS}),
repeated AS (SELECT flight_id FROM flights GROUP BY 1 HAVING count(flight_id) > 1),
results(relation, column_name, check_name, failures) AS (
    SELECT 'flights', 'flight_id', 'not_null', count(*) FROM flights WHERE flight_id IS NULL
    UNION ALL SELECT 'flights', 'flight_id', 'unique', count(*) FROM repeated
    UNION ALL SELECT 'stg_flights', 'flight_id', 'not_null', count(*) - count(flight_id) FROM stg
    UNION ALL SELECT 'stg_flights', 'flight_id', 'unique', count(*) FROM repeated
    UNION ALL SELECT 'stg_flights', 'flight_date', 'not_null', count(*) - count(flight_date)
        FROM stg
    UNION ALL SELECT 'stg_flights', 'status', 'not_null', count(*) - count(status) FROM stg
    UNION ALL SELECT 'daily_flight_stats', 'flight_date', 'not_null', count(*) - count(flight_date)
        FROM mart
    UNION ALL SELECT 'daily_flight_stats', 'status', 'not_null', count(*) - count(status) FROM mart)
SELECT *, failures = 0 AS passed FROM results"""

CHECK_SUMMARY = f"""
WITH relations(relation, stored_as, row_count) AS (
    SELECT 'flights', 'source', count(*) FROM flights
    UNION ALL SELECT 'stg_flights', 'view', count(*) FROM flights
    UNION ALL SELECT 'daily_flight_stats', 'table', count(*) FROM ({DAILY_STATS}))
SELECT relation, stored_as, row_count, CAST(count(*) AS INTEGER) AS checks_run,
    CAST(count(*) FILTER (NOT passed) AS INTEGER) AS checks_failed,
    CAST(sum(failures) AS BIGINT) AS failures
FROM relations JOIN ({CHECK_REPORT}) USING (relation)
GROUP BY 1, 2, 3"""

INCOMPLETE_FLIGHTS = """
SELECT 'flight_id' AS column_name, * FROM flights WHERE flight_id IS NULL
UNION ALL SELECT 'flight_date', * FROM flights WHERE scheduled_departure IS NULL
UNION ALL SELECT 'status', * FROM flights WHERE status IS NULL"""

DUPLICATE_FLIGHT_IDS = """
SELECT flight_id, n_records, n_versions
FROM (SELECT flight_id, count(*) AS n_records FROM flights GROUP BY 1)
JOIN (SELECT flight_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM flights) GROUP BY 1)
    USING (flight_id)
WHERE n_records > 1"""

QUARANTINE_SPLIT = f"""
SELECT {_FLIGHT_COLUMNS}, len(reasons) = 0 AS accepted, reasons
FROM (
    SELECT *, list_filter([
        CASE WHEN flight_id IS NULL THEN 'null_flight_id' END,
        CASE WHEN count(flight_id) OVER (PARTITION BY flight_id) > 1 THEN 'duplicate_flight_id' END,
        CASE WHEN scheduled_departure IS NULL THEN 'null_flight_date' END,
        CASE WHEN status IS NULL THEN 'null_status' END], lambda r: r IS NOT NULL) AS reasons
    FROM flights)"""

CONSISTENCY_REPORT = """
WITH results(check_name, failures) AS (
    SELECT 'unknown_status', count(*) FROM flights WHERE status NOT IN
        ('Scheduled', 'On Time', 'Delayed', 'Boarding', 'Departed', 'Arrived', 'Cancelled')
    UNION ALL SELECT 'scheduled_order', count(*) FROM flights
        WHERE scheduled_arrival <= scheduled_departure
    UNION ALL SELECT 'actual_order', count(*) FROM flights WHERE actual_arrival <= actual_departure
    UNION ALL SELECT 'missing_departure', count(*) FROM flights
        WHERE status IN ('Departed', 'Arrived') AND actual_departure IS NULL
    UNION ALL SELECT 'missing_arrival', count(*) FROM flights
        WHERE status = 'Arrived' AND actual_arrival IS NULL
    UNION ALL SELECT 'unexpected_departure', count(actual_departure) FROM flights
        WHERE status IN ('Scheduled', 'On Time', 'Delayed', 'Boarding', 'Cancelled'))
SELECT *, failures = 0 AS passed FROM results"""

DAILY_VOLUME = f"""
WITH stg AS {staged()},
calendar AS (
    SELECT CAST(unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY)) AS DATE)
        AS flight_date
    FROM stg),
counts AS (
    SELECT flight_date, count(scheduled_departure) AS flight_count
    FROM calendar LEFT JOIN stg USING (flight_date) GROUP BY 1),
expectations AS (
    SELECT *, (
        SELECT CASE WHEN count(*) = 4 THEN median(e.flight_count) END FROM counts e
        WHERE c.flight_date - e.flight_date IN (7, 14, 21, 28)) AS expected_count
    FROM counts c)
SELECT *, CASE WHEN flight_count = 0 THEN 'empty'
    WHEN flight_count < expected_count / 2 THEN 'low'
    WHEN flight_count > expected_count * 1.5 THEN 'high' ELSE 'ok' END AS verdict
FROM expectations"""

LATEST_UPDATES = """
SELECT * FROM flight_updates WHERE flight_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, update_id DESC) = 1"""

MERGED_FLIGHTS = f"""
SELECT f.*, 'kept' AS origin FROM flights f ANTI JOIN flight_updates USING (flight_id)
UNION ALL
SELECT {_FLIGHT_COLUMNS},
    CASE WHEN flight_id IN (SELECT flight_id FROM flights) THEN 'updated' ELSE 'inserted' END
FROM ({LATEST_UPDATES}) WHERE NOT removed"""

MART_AFTER_UPDATES = f"""
WITH merged AS ({MERGED_FLIGHTS}),
moved AS (
    SELECT * FROM flights SEMI JOIN flight_updates USING (flight_id)
    UNION ALL SELECT {_FLIGHT_COLUMNS} FROM merged WHERE origin != 'kept')
SELECT *, EXISTS (
    SELECT 1 FROM {staged("moved")} t WHERE t.flight_date IS NOT DISTINCT FROM m.flight_date
) AS touched
FROM ({daily_stats("merged")}) m"""

STATUS_HISTORY = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY changed_at, update_id) AS place,
        row_number() OVER (PARTITION BY flight_id, status, removed ORDER BY changed_at, update_id)
            AS place_in_state
    FROM (SELECT DISTINCT * FROM flight_updates WHERE flight_id IS NOT NULL)),
periods AS (
    SELECT flight_id, status, removed, min(place) AS first_place, min(changed_at) AS valid_from,
        count(*) AS update_count
    FROM islands GROUP BY flight_id, status, removed, place - place_in_state)
SELECT flight_id, CAST(row_number() OVER w AS INTEGER) AS period_no, status, removed, valid_from,
    lead(valid_from) OVER w AS valid_to, update_count
FROM periods WINDOW w AS (PARTITION BY flight_id ORDER BY first_place)"""

HOURLY_PROFILE = f"""
SELECT CAST(isodow(flight_date) AS INTEGER) AS weekday, departure_hour, {_MEASURES}
FROM {staged()} GROUP BY 1, 2"""

MONTHLY_ROLLUP = f"""
WITH stg AS (SELECT *, CAST(date_trunc('month', flight_date) AS DATE) AS m FROM {staged()})
SELECT 'month_status' AS grain, m AS flight_month, status, {_MEASURES} FROM stg GROUP BY m, status
UNION ALL SELECT 'month', m, NULL, {_MEASURES} FROM stg GROUP BY m
UNION ALL SELECT 'status', NULL, status, {_MEASURES} FROM stg GROUP BY status
UNION ALL SELECT 'total', NULL, NULL, {_MEASURES} FROM stg HAVING count(*) > 0"""

ROUTE_STATS = f"""
SELECT route_no, {_MEASURES}, count(*) FILTER (status = 'Cancelled') AS cancelled_count,
    CAST(CAST(median(tenths) * 10 AS BIGINT) * 0.01 AS DECIMAL(9, 2)) AS median_delay_min
FROM {staged()} GROUP BY 1"""

ROUTE_WEEKLY_TREND = f"""
WITH stg AS {staged()},
days AS (SELECT route_no, flight_date, count(*) AS flight_count FROM stg GROUP BY 1, 2)
SELECT d.*, count(*) AS flights_7d, {mean_minutes_sql("sum(tenths)", "count(tenths)")} AS avg_delay_7d
FROM days d JOIN stg s
    ON s.route_no = d.route_no AND s.flight_date BETWEEN d.flight_date - 6 AND d.flight_date
GROUP BY d.route_no, d.flight_date, d.flight_count"""

MOST_DELAYED = f"""
SELECT flight_date, CAST(row_number() OVER (
        PARTITION BY flight_date
        ORDER BY tenths DESC, flight_id NULLS LAST, route_no NULLS LAST, status NULLS LAST
    ) AS INTEGER) AS delay_rank,
    flight_id, route_no, status, {tenths_to_minutes_sql("tenths")} AS departure_delay_min
FROM {staged()} WHERE tenths IS NOT NULL QUALIFY delay_rank <= 10"""
