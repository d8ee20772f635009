"""Tests for reading and restoring SQL dumps. All data, including corrupt lines, is synthetic."""

import gzip
import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, substring_index

from martkit import cli
from martkit.plans.dumps import duckdb_sql, inspection, restore
from martkit.plans.dumps.blocks import DumpText
from martkit.plans.dumps.fields import FLIGHTS, DUMP_ID_COLUMN, TICKETS, unescape
from martkit.session import overridden
from martkit.sources.dump_files import by_folder, read_dump_files
from martkit.sources.tables import FLIGHT_COLUMNS, read_source
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.samples import at

OLD_DUMP = [
    "-- nightly export",
    "COPY bookings.gates (gate) FROM stdin;",
    "A1",
    "\\.",
    "COPY bookings.flights (status, flight_no, flight_id, scheduled_departure) FROM stdin;",
    "Arrived\tRT1\t1\t2025-09-02 01:00:00+03",
    "Arrived\tRT1\t2",
    "Arrived\tRT1\t3\t2025-02-30 01:00:00+03",
    "COPY bookings.tickets (remark) FROM stdin;",
    "\\.",
    "COPY bookings.tickets (remark) FROM stdin;",
    "\\.",
]
TRUNCATED_DUMP = [
    "COPY bookings.tickets (passenger_name, outbound, price, remark) FROM stdin;",
    "Жумрил\tt\t10.5\t\\\\N",
    "\tf\t\\N\ta\\tb",
]


def write_dump(path, lines, line_end="\n"):
    content = "".join(line + line_end for line in lines).encode()
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def escaped(value):
    if value is None:
        return r"\N"
    return str(value).replace("\\", r"\\").replace("\t", r"\t").replace("\n", r"\n")


def read_by_file_name(spark, location):
    return DumpText(
        read_dump_files(spark, str(location), lambda p: substring_index(p, "/", -1))
    )


@pytest.fixture
def dumps(spark, tmp_path):
    write_dump(tmp_path / "dumps" / "old.sql", OLD_DUMP, line_end="\r\n")
    write_dump(tmp_path / "dumps" / "cut.sql.gz", TRUNCATED_DUMP)
    write_dump(tmp_path / "dumps" / "binary.gz", ["PGDMP\x01\x00", *TRUNCATED_DUMP])
    return read_by_file_name(spark, tmp_path / "dumps")


class TestRestore:
    def test_rows_are_loaded_rejected_or_skipped(self, spark, warehouse, dumps, caplog):
        restore.restore(warehouse, dumps)
        report = restore.restore(warehouse, dumps)
        assert collect_sorted_rows(report.lines) == [
            ("cut.sql.gz", "bookings.tickets", 2, 0, 0),
            ("old.sql", "bookings.flights", 1, 3, 0),
            ("old.sql", "bookings.gates", 0, 0, 1),
            ("old.sql", "bookings.tickets", 0, 0, 0),
        ]
        assert collect_sorted_rows(spark.table("bookings.flights")) == [
            ("old.sql", 1, "RT1", "Arrived", at("2025-09-01 22:00"), None, None, None)
        ]
        assert collect_sorted_rows(spark.table("bookings.tickets")) == [
            ("cut.sql.gz", None, None, "", False, None, "a\tb"),
            ("cut.sql.gz", None, None, "Жумрил", True, Decimal("10.50"), r"\N"),
        ]
        rejected_df = warehouse.read(restore.LINE_QUARANTINE_TABLE).select(
            "line_no", "raw_line", "reason"
        )
        assert collect_sorted_rows(rejected_df) == [
            (7, OLD_DUMP[6], "field_count"),
            (8, OLD_DUMP[7], "bad_value"),
            (9, OLD_DUMP[8], "field_count"),
        ]

        table_sizes = report.tables.collect()
        assert {row[:2] for row in table_sizes} == {
            ("bookings.flights", 1),
            ("bookings.tickets", 2),
        }
        assert table_sizes[0].total_bytes >= table_sizes[1].total_bytes > 0
        assert collect_sorted_rows(report.refused) == [
            ("binary.gz", restore.BINARY_DUMP_MESSAGE)
        ]
        assert "refused dump binary.gz" in caplog.text
        assert all(
            map(spark.catalog.databaseExists, ["public_staging", "public_marts"])
        )

    def test_binary_only_input_leaves_tables_unchanged(
        self, spark, warehouse, dumps, tmp_path
    ):
        restore.restore(warehouse, dumps)
        binary_path = tmp_path / "dumps" / "binary.gz"
        assert restore.restore(
            warehouse, read_by_file_name(spark, binary_path)
        ).lines.isEmpty()
        for extra_args in ([], ["--all"]):
            command = [
                "restore",
                str(binary_path),
                "--warehouse",
                warehouse.root,
                *extra_args,
            ]
            assert cli.main(command) == cli.FAILED
        table_names = (FLIGHTS.name, TICKETS.name, restore.LINE_QUARANTINE_TABLE)
        assert [spark.table(name).count() for name in table_names] == [1, 2, 3]

    @pytest.mark.parametrize(
        "name", ["_a.sql", ".a.sql", "inner/_a.sql", "_inner/a.sql"]
    )
    def test_raises_on_hidden_files_spark_would_skip(self, spark, tmp_path, name):
        write_dump(tmp_path / "b.sql", OLD_DUMP)
        write_dump(tmp_path / "_SUCCESS", [])
        write_dump(tmp_path / name, OLD_DUMP)
        with pytest.raises(ValueError, match=r"rename [^,]*/[_.](a.sql|inner)$"):
            read_dump_files(spark, str(tmp_path))

    def test_raises_on_missing_path(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="no dump file or folder"):
            read_dump_files(spark, str(tmp_path / "absent"))


def test_restore_matches_reference_sql(spark, warehouse, folder):
    report = restore.restore(
        warehouse, DumpText(read_source(spark, folder, "dump_lines"))
    )
    assert_matches_sql(report.lines, duckdb_sql.RESTORE_COUNTS, folder)
    for table, sql in (
        (FLIGHTS, duckdb_sql.LOADED_FLIGHTS),
        (TICKETS, duckdb_sql.LOADED_TICKETS),
    ):
        assert_matches_sql(
            warehouse.read(table.name).toDF("dump_id", *table.types), sql, folder
        )


def test_preserves_all_lines_across_input_splits(spark, warehouse, tmp_path, typical):
    flights_df = read_source(spark, typical, "flights")
    header = f"COPY bookings.flights ({', '.join(FLIGHT_COLUMNS)}) FROM stdin;"
    data = ["\t".join(map(escaped, row)) for row in collect_sorted_rows(flights_df)]
    lines = [
        header,
        *data[:15_000],
        "\\.",
        *data[:3_000],
        header,
        *data[15_000:],
        "\\.",
    ]
    write_dump(tmp_path / "flights.sql", lines)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        lines_df = read_dump_files(spark, str(tmp_path / "flights.sql"))
    assert sorted(lines_df.select("line_no", "line_text").collect()) == list(
        enumerate(lines, start=1)
    )
    loaded_df = restore.load_table(warehouse, DumpText(lines_df), FLIGHTS)
    assert_same_rows(loaded_df.drop(DUMP_ID_COLUMN), flights_df)


def test_by_folder_concatenates_files_into_one_dump(spark, tmp_path):
    for name, lines in (
        ("c", OLD_DUMP[7:]),
        ("a.gz", OLD_DUMP[:5]),
        ("b.gz", OLD_DUMP[5:7]),
    ):
        write_dump(tmp_path / "old" / name, lines)
    lines_df = read_dump_files(spark, str(tmp_path), by_folder)
    numbered_lines = enumerate(OLD_DUMP, start=1)
    assert sorted(lines_df.collect()) == [
        (f"file:{tmp_path}/old", *line) for line in numbered_lines
    ]


@pytest.mark.parametrize("page_lines", [1, 2, 7])
def test_block_parsing_is_independent_of_page_boundaries(
    spark, warehouse, awkward, page_lines
):
    dumps = DumpText(read_source(spark, awkward, "dump_lines"), page_lines)
    assert_matches_sql(
        inspection.preflight(dumps), duckdb_sql.PREFLIGHT_REPORT, awkward
    )
    tickets_df = restore.load_table(warehouse, dumps, TICKETS).toDF(
        "dump_id", *TICKETS.types
    )
    assert_matches_sql(tickets_df, duckdb_sql.LOADED_TICKETS, awkward)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.text("\\tnrbfvNxЖ", max_size=8), min_size=60, max_size=100))
def test_unescape_decodes_left_to_right_in_one_pass(frame, fields):
    escape_map = dict(zip("tnrbfv\\", "\t\n\r\b\f\v\\"))
    expected = [
        re.sub(r"\\(.)", lambda m: escape_map.get(m[1], m[0]), field)
        for field in fields
    ]
    decoded_df = frame([(field,) for field in fields], "x string").select(
        unescape(col("x"))
    )
    assert [row[0] for row in decoded_df.collect()] == expected
