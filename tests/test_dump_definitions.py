"""Tests for restoring and validating dumps using their own DDL. All dumps are synthetic."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import col

from martkit.plans.dumps import restore
from martkit.plans.dumps.blocks import LINES_PER_PAGE, DumpText
from martkit.plans.dumps.constraints import check_constraints
from martkit.plans.dumps.definitions import DumpDefinitions
from martkit.plans.dumps.fields import DUMP_ID_COLUMN, fits
from martkit.plans.dumps.restore_all import RESTORED_FILES, restore_all
from martkit.sources.tables import read_source
from martkit.sources.warehouse import Warehouse
from tests.compare import sort_rows, to_local_path, collect_sorted_rows


@pytest.fixture
def dumps_of(frame):
    def build_dumps(*texts, page_lines=LINES_PER_PAGE):
        dumps = enumerate((text.split("\n") for text in texts), start=1)
        lines = [
            (dump_id, *line) for dump_id, dump in dumps for line in enumerate(dump)
        ]
        return DumpText(frame(lines, "dump_lines"), page_lines)

    return build_dumps


def get_column_types(df):
    return [data_type for _, data_type in df.drop(DUMP_ID_COLUMN).dtypes]


def test_restores_tables_with_column_types_from_ddl(warehouse, dumps_of):
    first_dump = """\
CREATE TABLE air."Crew Days" (
    "Crew, Id" integer NOT NULL,
    -- a comment, with a comma;
    pay numeric(6, 1) DEFAULT round(1.25, 1),
    note character varying(20) DEFAULT 'a, b)',
    day date,
    starts timestamp(3) without time zone,
    seats integer[],
    CONSTRAINT positive CHECK ((pay > (0)::numeric))
);
CREATE TABLE air.gates (code smallint, is_open boolean, width double precision);
CREATE TABLE air.unused (id bigint, total numeric(60,2));
COPY air."Crew Days" ("Crew, Id", pay, note, day, starts, seats) FROM stdin;
7\t1.5\tx\t2026-01-02\t2026-01-02 03:04:05.5\t{1,2}
7\t1.55\tx\t2026-01-02\t2026-01-02 03:04:05.5\t{1,2}
\\.
COPY air.notes (line) FROM stdin;
CREATE TABLE air.only_data (id integer);
\\."""
    second_dump = """\
CREATE TABLE air.unused (id smallint);
CREATE TABLE air.gates (code text, is_open boolean, width double precision);
COPY air.gates (code, is_open, width) FROM stdin;
A1\tt\t1e-05"""
    report = restore_all(warehouse, dumps_of(first_dump, second_dump))

    crew_df = warehouse.read(restore.to_warehouse_table_name("air.Crew Days"))
    assert crew_df.columns == [
        DUMP_ID_COLUMN,
        "Crew, Id",
        "pay",
        "note",
        "day",
        "starts",
        "seats",
    ]
    assert (
        get_column_types(crew_df)
        == "int decimal(6,1) string date timestamp_ntz array<int>".split()
    )
    starts = datetime(2026, 1, 2, 3, 4, 5, 500_000)
    assert collect_sorted_rows(crew_df) == [
        (1, 7, Decimal("1.5"), "x", starts.date(), starts, [1, 2])
    ]
    assert collect_sorted_rows(warehouse.table("air.gates")) == [(2, "A1", True, 1e-5)]
    assert get_column_types(warehouse.read("air.unused")) == ["bigint", "string"]
    assert collect_sorted_rows(
        warehouse.read(restore.LINE_QUARANTINE_TABLE).select("reason")
    ) == [("bad_value",)]
    sizes_df = report.tables.selectExpr("table_name", "row_count", "total_bytes > 0")
    assert collect_sorted_rows(sizes_df) == [
        ("air.Crew Days", 1, True),
        ("air.gates", 1, True),
        ("air.notes", 1, True),
        ("air.unused", 0, False),
    ]


EDGE_CASE_DDL = f"""\
/* not this one;
CREATE TABLE s.commented (a integer);
it's over */
COMMENT ON SCHEMA s IS 'nor /* this;
CREATE TABLE s.quoted (a integer);
';
create unlogged table if not exists S.Deep (
    ID integer, -- the row's key :)
    /* old integer, */ "it;s" NUMERIC( 5 , 1 ) CHECK {"(" * 40}id > 0{")" * 40},
    days smallint[] DEFAULT ARRAY[1, 2] NOT NULL,
    note text DEFAULT 'it''s (
    -- here; ',
    at timestamp(3)   with
        time zone
) WITH (fillfactor='90');
CREATE TABLE s.copied AS SELECT 1;
CREATE TABLE s.interrupted (a text DEFAULT 'x
COPY s.deep (id) FROM stdin;
'
\\.
\\connect "Other"
CREATE TABLE s.deep (id int8);
CREATE TABLE s.cut_off (a integer,"""


@pytest.mark.parametrize("page_lines", [1, 3, LINES_PER_PAGE])
def test_parses_comments_strings_and_nesting_across_page_boundaries(
    warehouse, dumps_of, page_lines
):
    definitions = DumpDefinitions(dumps_of(EDGE_CASE_DDL, page_lines=page_lines))
    assert collect_sorted_rows(definitions.columns().drop("dump_id")) == [
        ("Other", "s.deep", 0, "id", "bigint"),
        ("postgres", "s.deep", 0, "id", "int"),
        ("postgres", "s.deep", 1, "it;s", "decimal(5,1)"),
        ("postgres", "s.deep", 2, "days", "array<smallint>"),
        ("postgres", "s.deep", 3, "note", "string"),
        ("postgres", "s.deep", 4, "at", "timestamp"),
    ]
    definitions.report_unreadable(warehouse)
    quarantine_df = warehouse.read(restore.DEFINITION_QUARANTINE_TABLE)
    assert collect_sorted_rows(quarantine_df.select("line_no")) == [(15,), (16,), (22,)]


def test_validates_fields_against_per_row_types(frame):
    cases = {
        "smallint": (["-32768", None], ["32768", "1.0", ""]),
        "decimal(4,1)": (["-123.4", "0"], ["1234", "1.23", ".5", "1."]),
        "decimal(2,0)": (["12"], ["1.0"]),
        "date": (["2024-02-29"], ["2025-02-29"]),
        "array<int>": (["{}", '{1,NULL,"2"}'], ["{1,}", "{{1}}", "1", '{"NULL"}']),
        "array<string>": ([r'{a b,"\\"}, ",""}'], ['{a"b}']),
    }
    rows = [
        (text, data_type, text in valid)
        for data_type, (valid, invalid) in cases.items()
        for text in valid + invalid
    ]
    expected_df = frame(rows, "text string, type string, expected boolean")
    actual_df = expected_df.withColumn("expected", fits(col("text"), col("type")))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_by_database_restores_into_separate_schemas(warehouse, dumps_of):
    table_template = "CREATE TABLE s.t (n {});\nCOPY s.t (N) FROM stdin;\n1\n\\.\n"
    dump = f"{table_template.format('int')}\\connect north\n{table_template.format('text')}"
    restore_all(warehouse, dumps_of(dump), by_database=True)
    assert collect_sorted_rows(warehouse.read("postgres_s.t")) == [(1, 1)]
    assert collect_sorted_rows(warehouse.read("north_s.t")) == [(1, "1")]


def test_restores_many_tables_with_same_schema_in_one_write(
    warehouse, dumps_of, monkeypatch
):
    table_paths = {}
    monkeypatch.setattr(
        Warehouse, "adopt", lambda _, name, path, __: table_paths.update({name: path})
    )
    ddl = "".join(f"CREATE TABLE s.t{n} (n int);\n" for n in range(2_001))
    copy_blocks = "".join(
        f"COPY s.t{n} (n) FROM stdin;\n{n}\n\\.\n" for n in range(0, 2_001, 20)
    )
    report = restore_all(warehouse, dumps_of(ddl + copy_blocks))
    assert len(table_paths) == report.tables.count() == 2_001
    assert collect_sorted_rows(
        warehouse.spark.read.parquet(table_paths["s.t2000"])
    ) == [(1, 2_000)]
    output_dir = to_local_path(warehouse.root).joinpath(*RESTORED_FILES.split("."))
    assert len(list(output_dir.rglob("_SUCCESS"))) == 1


CONSTRAINTS_DDL = """\
CREATE TABLE s.legs (id int PRIMARY KEY NOT NULL, "unique" text DEFAULT 'NOT NULL', day int,
    prior int REFERENCES s.legs(id) CHECK (prior IS NOT NULL OR id = 1), UNIQUE (day, id));
CREATE TABLE s."Bag Tags" (leg int, day int, unique_tag boolean, gate text NOT NULL);
CREATE TABLE s.empty (code text UNIQUE);
COPY s.legs (day, id, prior) FROM stdin;
5\t1\t\\N
5\t1\t1
\\N\t2\t01
\\N\t2\t9
5\t\\N\t9
too short
\\.
COPY s."Bag Tags" (leg, day) FROM stdin;
1\t5
2\t5
2\t\\N
\\.
ALTER TABLE ONLY s."Bag Tags"
    ADD CONSTRAINT fk FOREIGN KEY (day, leg) REFERENCES s.legs(day, id);
ALTER TABLE s."Bag Tags" ADD FOREIGN KEY (leg) REFERENCES s.empty (code);
ALTER TABLE s.legs ADD COLUMN extra int NOT NULL;
CREATE UNIQUE INDEX ON s.legs (day);
\\connect other
CREATE TABLE s.legs (id int UNIQUE);
COPY s.legs (id) FROM stdin;
1
\\.
ALTER TABLE s.legs ADD PRIMARY KEY (id)"""


def test_validates_dump_against_declared_constraints(warehouse, dumps_of):
    expected = [
        ("postgres", "s.legs", "not_null", "id", "", 5, 1),
        ("postgres", "s.legs", "unique", "id", "", 5, 2),
        ("postgres", "s.legs", "unique", "day,id", "", 5, 1),
        ("postgres", "s.legs", "foreign_key", "prior", "s.legs(id)", 5, 3),
        ("postgres", "s.Bag Tags", "not_null", "gate", "", 3, 3),
        ("postgres", "s.Bag Tags", "foreign_key", "day,leg", "s.legs(day,id)", 3, 1),
        ("postgres", "s.Bag Tags", "foreign_key", "leg", "s.empty(code)", 3, 3),
        ("postgres", "s.empty", "unique", "code", "", 0, 0),
        ("other", "s.legs", "unique", "id", "", 1, 0),
    ]
    report_df = check_constraints(
        warehouse, dumps_of(CONSTRAINTS_DDL, f"PGDMP\n{CONSTRAINTS_DDL}", page_lines=4)
    )
    assert collect_sorted_rows(report_df) == sort_rows(
        (1, *row, row[-1] == 0) for row in expected
    )


IDENTIFIER_PATTERN = r'(?:"[^"]*"|\w+)'


def parse_identifiers(text):
    return tuple(
        n.strip('"') if n[0] == '"' else n.lower()
        for n in re.findall(IDENTIFIER_PATTERN, text)
    )


def parse_dumps_sequentially(lines):
    """Return SQL text keyed by (dump ID, database) and rows keyed by (dump ID, database, table)."""
    statements = defaultdict(str)
    rows = defaultdict(list)
    for dump_id, dump in groupby(sorted(lines), itemgetter(0)):
        texts = [line[2] for line in dump]
        database = "postgres"
        table = None
        columns = None
        for text in [] if texts[0].startswith("PGDMP") else texts:
            if columns:
                if text == "\\.":
                    columns = None
                elif len(fields := text.split("\t")) == len(columns):
                    rows[dump_id, database, table].append(dict(zip(columns, fields)))
            elif header := re.fullmatch(r"COPY (.*?) \((.*)\) FROM stdin;", text):
                table = ".".join(parse_identifiers(header[1]))
                columns = parse_identifiers(header[2])
            elif text.startswith("\\connect "):
                database = parse_identifiers(text)[1]
            else:
                statements[dump_id, database] += f"{text}\n"
    return statements, rows


def parse_declared_checks(ddl):
    """Yield (table, kind, columns, target) per constraint. Only handles DDL in typical dumps."""
    ddl = re.sub(r"""(?s)("[^"]*")|'[^']*'|--[^\n]*|/\*.*?\*/""", r"\1", ddl)
    ddl = re.sub(r"(?i)\bcheck \(+[^()]*\)", "(", ddl)
    statement_pattern = rf"(?im)^(?:create|alter)[\w ]* table[\w ]* ({IDENTIFIER_PATTERN}\.{IDENTIFIER_PATTERN})\s*(?:\(|add)([^;]*);"
    for raw_table_name, body in re.findall(statement_pattern, ddl):
        table = ".".join(parse_identifiers(raw_table_name))
        for clause in re.findall(r'(?:\([\w ,"]+\)|\[.*?\]|[^,])+', body):
            key_match = re.search(r"(?i)(?:key|unique) (\(.*?\))", clause)
            columns = (
                parse_identifiers(key_match[1])
                if key_match
                else parse_identifiers(clause)[:1]
            )
            if re.search(r"(?i)primary key|not null", clause):
                yield from ((table, "not_null", (column,), ()) for column in columns)
            if re.search(r"(?i)primary key|\bunique\b", clause):
                yield table, "unique", columns, ()
            if target := re.search(r"(?i)references (.*?\))", clause):
                yield table, "foreign_key", columns, parse_identifiers(target[1])


def test_constraint_checks_match_python_reference_implementation(
    spark, warehouse, typical
):
    lines_df = read_source(spark, typical, "full_dump_lines")
    statements, rows = parse_dumps_sequentially(lines_df.collect())

    def count_non_null_keys(scope, table, columns):
        keys = (
            tuple(row.get(name, r"\N") for name in columns)
            for row in rows[*scope, table]
        )
        return Counter(key for key in keys if r"\N" not in key)

    expected = []
    for scope, ddl in statements.items():
        for table, kind, columns, target in set(parse_declared_checks(ddl)):
            key_counts, row_count, parent = (
                count_non_null_keys(scope, table, columns),
                len(rows[*scope, table]),
                target[:2],
            )
            parent_keys = count_non_null_keys(scope, ".".join(parent), target[2:])
            failures = {
                "not_null": row_count - key_counts.total(),
                "unique": sum(count > 1 for count in key_counts.values()),
                "foreign_key": sum(
                    count for key, count in key_counts.items() if key not in parent_keys
                ),
            }[kind]
            reference = f"{'.'.join(parent)}({','.join(target[2:])})" if target else ""
            expected.append(
                (*scope, table, kind, ",".join(columns), reference, row_count, failures)
            )
    report_df = check_constraints(warehouse, DumpText(lines_df)).drop("passed")
    assert any(row[-1] for row in expected) and collect_sorted_rows(
        report_df
    ) == sort_rows(expected)
