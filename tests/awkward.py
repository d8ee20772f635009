"""Generate small source tables from edge-case values, with many nulls, ties and duplicates.

All content is synthetic test data, including the accounts, their passwords and the
deliberately corrupted dumps and JSON documents.
"""

import json
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random
from typing import Any

import pyarrow
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkit.sources.tables import SCHEMAS, get_source_path

ABSENT = object()

FLIGHT_IDS = [None, *range(-2, 40), 2**63 - 1, -(2**63)]
ROUTES = [None, "", "RT1", "rt1", "RT1 ", "RT2", "Ж✈", "R" * 40_000]
STATUSES = [
    None,
    "",
    "Arrived",
    "arrived",
    "Arrived ",
    "Departed",
    "Delayed",
    "Cancelled",
]
STATUSES += ["Scheduled", "On Time", "Boarding", "Прибыл", "\uffff", "🛬"]
DEPARTURES = [
    None,
    datetime(2025, 9, 1, 23, 59, 59, 999_999, UTC),
    datetime(2025, 9, 2, 0, 0, tzinfo=UTC),
    # Timestamps around Berlin's repeated hour at the end of DST, and around the year boundary.
    datetime(2025, 10, 25, 22, 30, tzinfo=UTC),
    datetime(2025, 10, 26, 0, 30, tzinfo=UTC),
    datetime(2025, 10, 26, 1, 30, tzinfo=UTC),
    datetime(2025, 10, 26, 22, 30, tzinfo=UTC),
    datetime(2025, 12, 31, 23, 30, tzinfo=UTC),
    datetime(2026, 3, 1, 0, 0, tzinfo=UTC),
]
DELAY_SECONDS = [None, 0, 3, -3, 2.999999, -2.999999, 9, 600, 3600, -3600, 400_000]

TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "\u00a0",
    "Flight",
    "flights delay",
    "DELAY_of the\nflight.",
]
TEXTS += ['said "x" \\ \u2028 ✈', "рейсflight", "flight2 𝐀delay"]
DATABASES = ["air", "Air", "a b"]
SCHEMA_NAMES = ["bookings", "public_marts", "Bookings", "bookings\n", "pg_catalog"]
TABLE_NAMES = ["flights", "Flights", "flight_delay", "рейсы", "a b", "t1", "t2", "t3"]
COLUMN_NAMES = ["flight_id", "Flight_Id", "delay", ""]
DATA_TYPES = ["text", "bigint"]
OWNERS = [None, "", " ", "ops", "Ops", "отдел"]
TAGS = [None, "", "pii", "PII", "tier.one", "a b"]
PROJECTS = [
    "p",
    "P",
    "",
    ".hidden",
    "_p",
    "a/b",
    "100%",
    "%41",
    "a+b c",
    "проект",
    "007",
    "a=b:*",
]
EVENT_TIMES = [
    "2026-08-14T06:00:00Z",
    "2026-08-14T09:00:00+03:00",
    "2026-08-14T05:59:59.999999Z",
]
EVENT_TIMES += [
    "2026-08-14T06:00:01.5Z",
    "2026-08-14T06:00:02Z",
    "2026-08-14T03:00:00-03:30",
]
EVENT_TIMES += [
    "2026-08-14T06:30:00.000001Z",
    "2026-08-13T23:30:00-01:00",
    "2026-08-15T06:00:01Z",
]
INVALID_EVENT_TIMES = [
    None,
    5,
    "2026-02-30T00:00:00Z",
    "2026-08-14 06:00:00Z",
    "2026-08-14T06:00:00",
]
INVALID_EVENT_TIMES += [
    "2026-08-14T24:00:00Z",
    "2026-08-14T06:00:00.1234567Z",
    "2026-08-14T06:00:00Z\n",
]

DUMP_TEXT_VALUES = [
    r"\N",
    "",
    r"\\N",
    r"a\tb",
    r"a\\tb",
    r"\\\t",
    "end\\",
    r"\x\n\r\b\f\v",
    " Ж ",
    "NULL",
]
DUMP_TIMESTAMP_VALUES = [
    r"\N",
    "2025-09-02 03:00:00+03",
    "2025-09-01 20:29:59.999999-03:30",
]
DUMP_FIELDS = {
    "flight_id": [r"\N", "1", "2", "-0", "007", "-9223372036854775808"] * 6
    + ["", "+1", " 1", "1.0", "9223372036854775808", "١"],
    "scheduled_departure": DUMP_TIMESTAMP_VALUES * 10
    + [
        "",
        "2025-02-30 00:00:00+00",
        "2025-09-01 24:00:00+00",
        "2025-09-01 00:00:00",
        "infinity",
    ],
    "actual_departure": DUMP_TIMESTAMP_VALUES,
    "outbound": ["t", "f", r"\N"] * 6 + ["true", "T", ""],
    "price": ["1", "-0.5", "99999999.99", r"\N"] * 6
    + ["1.234", "123456789", ".5", "1.", "1e2"],
}
DUMP_HEADERS = [
    ("bookings.flights", ["flight_id"]),
    (
        "bookings.flights",
        ["flight_id", "route_no", "scheduled_departure", "actual_departure"],
    ),
    ("bookings.flights", ["status", "gate", "flight_no", "flight_id"]),
    ("bookings.tickets", ["ticket_no", "flight_id", "outbound", "price", "remark"]),
    ("bookings.tickets", ["remark"]),
    ("bookings.Flights", ["flight_id"]),
    ("bookings.gates", ["gate"]),
]


def build_arrow_table(rows: list[tuple], schema: str) -> pyarrow.Table:
    """Build an Arrow table from `rows`. `schema` is a DDL string or a source table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pyarrow.Table.from_pylist(records, arrow_schema)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each source table as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        parquet.write_table(
            build_arrow_table(tables.get(name, []), name),
            get_source_path(data_dir, name),
        )
    return str(data_dir)


class EdgeCaseTableGenerator:
    """Generates random rows for each source table, guaranteeing only its key constraints."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._pick = self._random.choice
        self._places = self._some_of(
            list(product(DATABASES, SCHEMA_NAMES, TABLE_NAMES)), 0.6
        )
        self._fqns = [
            self._fqn(table_path)
            for table_path in self._random.sample(self._places, 24)
        ]

    def all(self) -> dict[str, list[tuple]]:
        return {name: getattr(self, name)() for name in SCHEMAS}

    def flights(self) -> list[tuple]:
        rows = [self._flight() for _ in range(80)]
        return rows + rows[:15]

    def flight_updates(self) -> list[tuple]:
        rows = [
            (
                i,
                self._pick(DEPARTURES[1:4]),
                self._random.random() < 0.3,
                self._pick([None, *ids]),
            )
            + self._flight(STATUSES[:3])[1:]
            for i, ids in enumerate([range(30, 46)] * 60)
        ]
        return rows + rows[:10]

    def dump_lines(self) -> list[tuple]:
        rows = []
        first_lines = ["PGDMP\x01", " PGDMP", "", "\\.", "-- export", None, None]
        for dump_id, first_line in enumerate(first_lines, start=-2):
            lines = [] if first_line is None else [first_line]
            for _ in range(self._pick([1, 6, 9])):
                lines += self._dump_block()
            step = self._pick([1, 1, 7_001, 2**40])
            rows += [(dump_id, (i - 3) * step, line) for i, line in enumerate(lines)]
        rows.append((2**40, 1, ""))
        return self._random.sample(rows, len(rows))

    def db_schemas(self) -> list[tuple]:
        rows = [(i, *names) for i, names in enumerate(product(DATABASES, SCHEMA_NAMES))]
        return self._some_of(rows, 0.85)

    def db_relations(self) -> list[tuple]:
        estimates = [
            -1.0,
            0.5,
            2.5,
            3.5,
            2.7,
            -0.5,
            1e19,
            2.0**63,
            float("inf"),
            float("nan"),
        ]
        relation_keys = self._some_of(list(product(range(16), TABLE_NAMES)), 0.6)
        return [
            (i, *key, self._pick("rrrrvmi"), self._pick(estimates), self._pick(TEXTS))
            for i, key in enumerate(relation_keys)
        ]

    def db_columns(self) -> list[tuple]:
        return [
            (
                relation_id,
                self._pick([1, 2]),
                name,
                self._pick(DATA_TYPES),
                self._pick(TEXTS),
            )
            for relation_id, name in self._some_of(
                list(product(range(90), COLUMN_NAMES)), 0.3
            )
        ]

    def relation_files(self) -> list[tuple]:
        sizes = [0, 1, 10_239, 10_240, 10_485_247, 10_485_248, 2**45, 2**55]
        return [
            (self._pick(range(90)), f"file/{i}", self._pick(sizes)) for i in range(90)
        ]

    def catalog_entities(self) -> list[tuple]:
        def make_column() -> tuple | None:
            name = self._pick([None, *COLUMN_NAMES])
            data_type = self._pick([None, *DATA_TYPES])
            return self._or_null(
                (self._pick([None, 1, 2]), name, data_type, self._pick(TEXTS))
            )

        return [
            (self._fqn(table_path), *table_path, self._pick("rrv"), self._pick(TEXTS))
            + (self._random.random() < 0.2, self._list(make_column, 5), *self._meta())
            for table_path in self._places
        ]

    def model_nodes(self) -> list[tuple]:
        ids = [f"{prefix}{i}" for prefix in "nNж" for i in range(15)]

        def make_column() -> tuple | None:
            name = self._pick([None, *COLUMN_NAMES])
            return self._or_null((name, self._pick(TEXTS), self._tags()))

        return [
            (
                node_id,
                self._pick(PROJECTS),
                self._resource_type(),
                self._pick([None, *self._fqns]),
            )
            + (
                self._pick(TEXTS),
                self._list(lambda: self._pick([None, "gone", *ids]), 5),
            )
            + (self._tags(), self._or_null(self._meta()), self._list(make_column))
            for node_id in ids
        ]

    def model_artifacts(self) -> list[tuple]:
        return [
            (
                name,
                self._artifact(self._manifest_node),
                self._artifact(self._catalog_node),
            )
            for name in PROJECTS
        ]

    def full_dump_lines(self) -> list[tuple]:
        return self.dump_lines()

    def model_releases(self) -> list[tuple]:
        return self.model_artifacts()[1:]

    def run_events(self) -> list[tuple]:
        def make_dataset() -> Any:
            namespace, _, name = self._pick(self._fqns[:10]).partition(".")
            valid_dataset = {"namespace": namespace, "name": name}
            return self._mostly(
                [valid_dataset],
                [None, 7, {"name": name}, {**valid_dataset, "name": None}],
            )

        def make_event() -> dict:
            return self._object(
                eventType=self._mostly(
                    ["START", "COMPLETE"] * 3 + ["FAIL", "ABORT", "OTHER"],
                    ["start", "", 1, None],
                ),
                eventTime=self._mostly(EVENT_TIMES, INVALID_EVENT_TIMES),
                run=self._mostly(
                    [{"runId": i} for i in ["", *"123456789"]], [{"runId": 1}, "1"]
                ),
                job=self._mostly(
                    [
                        {"namespace": namespace, "name": name}
                        for namespace, name in ("nj", "Nj", "nk")
                    ],
                    [{"namespace": "n"}, [], ABSENT],
                ),
                inputs=self._mostly([self._list(make_dataset)], ["x", {}, ABSENT]),
                outputs=self._list(make_dataset, 2),
            )

        return [
            (i, DEPARTURES[1], self._json_text(make_event(), 0.1)) for i in range(170)
        ]

    def catalog_users(self) -> list[tuple]:
        def make_account() -> dict:
            configs = [{"password": "made-up", "cost": 12}, {"password": None}, {}]
            mechanism = self._object(
                authType=self._pick(["BASIC", "", None, 3, ABSENT]),
                config=self._pick([*configs, *configs, None, "{}", [{}], ABSENT]),
                password="elsewhere",
            )
            return self._object(
                name=self._pick(
                    ['a"b\\', "", "null", "12", None, 2**63 + 1, True, ABSENT]
                ),
                Name="other",
                displayName=self._pick([*TEXTS, [1, None, "2"], {"a": {}}]),
                isBot=self._pick([True, False, ABSENT]),
                profile={
                    "name": "inner",
                    "password": "elsewhere",
                    "a.b": [None, 1.0, {}],
                },
                authenticationMechanism=self._mostly(
                    [mechanism], [None, "x", [mechanism], ABSENT]
                ),
            )

        prefixes = ["admin@", "admin@", "Admin@", "sysadmin@", 'admin@"\\$1ж']
        return [
            (
                f"{self._pick(prefixes)}{i}.example",
                self._json_text(make_account(), 0.15) or "",
            )
            for i in range(60)
        ]

    def _flight(self, statuses: list = STATUSES) -> tuple:
        departure = self._pick(DEPARTURES)
        delays = [self._pick(DELAY_SECONDS) for _ in range(3)]
        base_time = departure or DEPARTURES[1]
        times = [
            None if delay is None else base_time + timedelta(seconds=delay)
            for delay in delays
        ]
        return (
            self._pick(FLIGHT_IDS),
            self._pick(ROUTES),
            self._pick(statuses),
            departure,
            *times,
        )

    def _dump_block(self) -> list[str]:
        table, columns = self._pick(DUMP_HEADERS)
        header = f"COPY {table} ({', '.join(columns)}) FROM stdin;"
        lines = [header]
        for _ in range(self._pick([0, 2, 9])):
            line = "\t".join(
                self._pick(DUMP_FIELDS.get(name, DUMP_TEXT_VALUES)) for name in columns
            )
            lines.append(
                self._mostly([line], ["", f"{line}\t", header, "\\. ", "PGDMP"])
            )
        trailing_lines = ["\\.", "1\t2", f" {header}", f"{header} ", "SELECT 1;"]
        return lines + self._pick(
            [["\\."], ["\\."], ["\\.", self._pick(trailing_lines)], []]
        )

    def _artifact(self, make_node: Any) -> str | None:
        def make_section(ids: str) -> Any:
            entries = {name: self._mostly([make_node()], [None, 1]) for name in ids}
            return self._mostly([entries], [None, ABSENT, {}])

        return self._json_text(
            self._object(nodes=make_section("abcж"), sources=make_section("AB")), 0.3
        )

    def _manifest_node(self) -> dict:
        database, schema, table = self._pick(self._places[:8])
        meta = dict(zip(["owner", "contains_pii", "refresh_schedule"], self._meta()))
        return self._object(
            resource_type=self._resource_type(),
            database=self._mostly([database], [None, ABSENT]),
            schema=schema,
            name=table,
            alias=self._pick([table, None, ABSENT, "", "t1"]),
            description=self._pick([*TEXTS, ABSENT]),
            tags=self._tags(),
            meta=self._mostly([meta], [None, ABSENT, {}]),
            columns=self._columns(description=self._pick(TEXTS), tags=self._tags()),
            depends_on=self._or_null(
                {"nodes": self._list(lambda: self._pick([None, *"abcABx"]))}
            ),
        )

    def _catalog_node(self) -> dict:
        metadata = dict(
            zip(["database", "schema", "name"], self._pick(self._places)), type="VIEW"
        )
        return self._object(
            metadata=self._mostly([metadata], [None, {"type": ""}]),
            columns=self._columns(
                type="text",
                index=self._pick([1, None, ABSENT]),
                comment=self._pick(TEXTS),
            ),
        )

    def _columns(self, **fields: Any) -> Any:
        names = self._some_of([*COLUMN_NAMES, "\uffff", "🛬"], 0.5)
        columns = {
            name: self._or_null(self._object(name="other", **fields)) for name in names
        }
        return self._mostly([columns], [None, ABSENT])

    def _json_text(self, value: dict, invalid_rate: float) -> str | None:
        ensure_ascii = self._pick([True, False])
        indent = self._pick([None, 1])
        text = json.dumps(value, ensure_ascii=ensure_ascii, indent=indent)
        if self._random.random() >= invalid_rate:
            return self._pick([text, f" {text}\n"])
        invalid_texts = [
            None,
            "",
            "null",
            "7",
            text[:-1],
            f"[{text}]",
            f"{text}}}",
            f"{text}{text}",
        ]
        return self._pick([*invalid_texts, text.replace('"', "'")])

    def _meta(self) -> tuple:
        return (
            self._pick(OWNERS),
            self._pick([None, None, False, False, True]),
            self._pick(OWNERS),
        )

    def _resource_type(self) -> str:
        return self._pick(["model"] * 6 + ["source", "source", "test", "test", "Model"])

    def _tags(self) -> list | None:
        return self._list(lambda: self._pick(TAGS))

    def _list(self, make_element: Any, max_length: int = 3) -> list | None:
        return self._or_null(
            [make_element() for _ in range(self._random.randint(0, max_length))]
        )

    def _or_null(self, value: Any) -> Any:
        return self._mostly([value], [None])

    def _mostly(self, common_values: list, rare_values: list) -> Any:
        return self._pick(rare_values if self._random.random() < 0.1 else common_values)

    def _some_of(self, values: list, fraction: float) -> list:
        return [value for value in values if self._random.random() < fraction]

    @staticmethod
    def _object(**fields: Any) -> dict:
        return {name: value for name, value in fields.items() if value is not ABSENT}

    @staticmethod
    def _fqn(table_path: tuple) -> str:
        return ".".join(["demo_postgres", *table_path])
