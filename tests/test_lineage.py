"""Test lineage on small projects whose results can be verified by hand."""

import json
import re
from contextlib import suppress

import pytest
from pyspark.sql.functions import lit, replace, substring_index

from martkit.plans.lineage import analysis
from martkit.plans.lineage.columns import trace_columns
from martkit.plans.lineage.declared import lineage_edges
from martkit.plans.lineage.queries import column_sources
from martkit.sources.tables import read_source
from tests.compare import sort_rows, collect_sorted_rows
from tests.samples import node


def test_lineage_edges_only_target_models(frame):
    nodes = [
        node("raw", "mart", "source"),
        node("same raw", resource_type="source", fqn="raw"),
        node("mart", "raw raw mart check unknown"),
        node("check", "mart", "test"),
    ]
    assert collect_sorted_rows(lineage_edges(frame(nodes, "model_nodes"))) == [
        ("raw", "mart")
    ]


def test_pii_propagates_through_models_flagged_as_non_pii(frame):
    nodes = [
        node("guests", meta=(None, True, None)),
        node("masked", "guests", meta=(None, False, None)),
        node("report", "masked gates"),
        node("gates"),
    ]
    assert collect_sorted_rows(
        analysis.trace_pii_propagation(frame(nodes, "model_nodes"))
    ) == [
        ("guests", 0, "guests", True),
        ("masked", 1, "guests", False),
        ("report", 2, "guests", None),
    ]


MODELS = {
    "staged": """-- select nothing from here
        with raw as (select * from "db"."s"."legs"),
        shaped as (
            select id, /* gate, */ "Left At"::date as day, extract(hour from "Left At")::int hour,
                case when state in ('gate', 'it''s, ok') then true end as is_ok
            from raw where gate > 0
        )
        select * from shaped""",
    "mart": """SELECT S.Day, count(*) AS n, max(hour) FILTER (WHERE is_ok) AS last_hour,
            cast(g.name AS numeric(8, 1)) AS gate
        FROM db.s.staged AS s LEFT JOIN db.s.gates g ON g.id = s.id GROUP BY 1""",
    "nested": """select id
        from (with legs as (select gate id from legs) select * from legs) inner_legs
        union all select l.id from s.legs l;""",
    "odd": "select id from legs intersect select id from legs",
    "after_odd": "select odd.id, n from db.s.odd, mart",
}
LEGS_COLUMNS = ("id", "Left At", "state", "gate", "date", "hour")


@pytest.fixture
def trace(frame):
    def run_trace(models, catalog_columns=LEGS_COLUMNS):
        rows = [
            ("legs", "source", None),
            *((name, "model", code) for name, code in models.items()),
        ]
        nodes_df = frame(
            rows, "node_id string, resource_type string, compiled_code string"
        )
        nodes_df = nodes_df.selectExpr(
            "*", "'project' AS project_name", "'x.db.s.' || node_id AS fqn"
        )
        columns_df = frame(
            [("x.db.s.legs", name) for name in catalog_columns],
            "fqn string, column_name string",
        )
        short_names = {
            name: replace(name, lit("x.db.s.")) for name in ("fqn", "source_fqn")
        }
        return collect_sorted_rows(
            trace_columns(nodes_df, columns_df).withColumns(short_names)
        )

    return run_trace


def test_traces_columns_through_ctes_joins_and_models(trace):
    assert trace(MODELS) == sort_rows(
        [
            ("staged", "id", "legs", "id", "traced"),
            ("staged", "day", "legs", "Left At", "traced"),
            ("staged", "hour", "legs", "Left At", "traced"),
            ("staged", "is_ok", "legs", "state", "traced"),
            ("mart", "day", "legs", "Left At", "traced"),
            ("mart", "n", None, None, "constant"),
            ("mart", "last_hour", "legs", "Left At", "traced"),
            ("mart", "last_hour", "legs", "state", "traced"),
            ("mart", "gate", "gates", "name", "partial"),
            ("nested", "id", "legs", "gate", "traced"),
            ("nested", "id", "legs", "id", "traced"),
            ("odd", None, None, None, "unsupported"),
            ("after_odd", "id", "odd", "id", "partial"),
            ("after_odd", "n", "mart", None, "generated"),
        ]
    )


# Maps each select item to its output name and the single-letter columns it references.
SELECT_ITEM_CASES = {
    "a": ("a", "a"),
    "a is distinct from b as changed": ("changed", "ab"),
    "array[a, b] as ab": ("ab", "ab"),
    "coalesce(a[1], b) first_one": ("first_one", "ab"),
    "extract(hour from a)": ("extract", "a"),
    "max(b)": ("max", "b"),
    "cast(c as double precision)": ("c", "c"),
    "a + b * 1.5e2": ("?column?", "ab"),
    f"{'abs(' * 40}a{')' * 40} + c deep": ("deep", "ac"),
    "a::timestamp with time zone at time zone 'UTC' + interval '1' day AS later": (
        "later",
        "a",
    ),
    "case when a > date '2026-01-01' then b end picked": ("picked", "ab"),
    "sum(a) over (partition by b order by c desc nulls last rows 2 preceding) s": (
        "s",
        "abc",
    ),
}
UNSUPPORTED_QUERIES = [
    "",
    "select a, from legs",
    "select a from legs where",
    "select a from (select a from legs",
    "select a from legs) x",
    "select a from legs; select 1",
    "select a from {{ ref('legs') }}",
    "select 'open from legs",
    "select (select max(a) from legs) as m",
    "select a from legs join gates using (id)",
    "select a from legs, unnest(b) u",
    "select * from legs",
]


def test_extracts_only_column_references_and_flags_unsupported_sql(trace):
    models = {"m": f"select {', '.join(SELECT_ITEM_CASES)} from s.legs"}
    models |= {f"u{i}": code for i, code in enumerate(UNSUPPORTED_QUERIES)}
    expected = [
        ("m", name, "legs", ref, "traced")
        for name, refs in SELECT_ITEM_CASES.values()
        for ref in refs
    ]
    expected += [
        (name, None, None, None, "unsupported") for name in models if name != "m"
    ]
    assert trace(models, catalog_columns=()) == sort_rows(expected)


def test_reports_reason_when_column_has_no_source(trace):
    models = {
        "hen": "select x, 1 as one from egg",
        "egg": "select x from hen",
        "vague": "select id, q.gate, egg.y from legs a cross join legs b, egg",
    }
    assert trace(models) == [
        ("egg", "x", None, None, "cyclic"),
        ("hen", "one", None, None, "constant"),
        ("hen", "x", None, None, "cyclic"),
        ("vague", "gate", "vague", "gate", "unresolved"),
        ("vague", "id", "vague", "id", "unresolved"),
        ("vague", "y", "egg", "y", "unresolved"),
    ]


# The compiled SQL in the `typical` dataset's artifacts uses only these two constructs.
TABLE_ALIAS_PATTERN = r'"(.*?)"\."(.*?)"\."(.*?)" (t\d)'
SELECT_ITEM_PATTERN = r"(t\d)\.(\w+)(?: as [\w(),]+\) as (\w+))?"


def test_column_sources_match_python_reference(spark, typical):
    upstream, sources = {}, set()
    for project in read_source(spark, typical, "model_artifacts").collect():
        with suppress(TypeError, ValueError):
            manifest = json.loads(project.manifest_json)
            for model in (
                manifest.get("nodes", {}) | manifest.get("sources", {})
            ).values():
                fqn_parts = [
                    model["database"],
                    model["schema"],
                    model.get("alias") or model["name"],
                ]
                if model["resource_type"] == "source" and all(fqn_parts):
                    sources.add(".".join(fqn_parts))
                code = model.get("compiled_code") or ""
                tables_by_alias = {
                    t[3]: ".".join(t[:3]) for t in re.findall(TABLE_ALIAS_PATTERN, code)
                }
                for alias, column, output_name in re.findall(
                    SELECT_ITEM_PATTERN, code.partition("\n")[0]
                ):
                    if all(fqn_parts):
                        upstream[".".join(fqn_parts), output_name or column] = (
                            tables_by_alias[alias],
                            column,
                        )

    expected = set()
    status_by_table = dict.fromkeys(sources, "traced") | {
        table: "unresolved" for table, _ in upstream
    }
    for start in upstream:
        path = [start]
        while path[-1] in upstream and upstream[path[-1]] not in path:
            path.append(upstream[path[-1]])
        if path[-1] in upstream:
            expected.add((*start, None, None, "cyclic"))
        else:
            expected.add(
                (*start, *path[-1], status_by_table.get(path[-1][0], "partial"))
            )
    fqns_without_service = {
        name: substring_index(name, ".", -3) for name in ("fqn", "source_fqn")
    }
    result_df = column_sources(spark, typical).withColumns(fqns_without_service)
    assert len(expected) > 500 and set(result_df.collect()) == expected
