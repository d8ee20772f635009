"""Scalability tests covering physical query plans and hot keys."""

import re
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from martkit.operators import paths, similarity
from martkit.plans.catalog import queries as catalog
from martkit.plans.dumps import queries as dumps
from martkit.plans.flights import queries as flights
from martkit.plans.runs import queries as runs
from martkit.session import overridden
from martkit.sources.warehouse import Warehouse
from tests.awkward import write_tables
from tests.compare import LARGE_DATA_SETTINGS
from tests.samples import at, make_deliveries, make_event, flight, node


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def find_shuffle_nodes(df):
    """Return the Exchange nodes of the physical plan, each with its subtree."""

    def iter_exchanges(plan_node):
        if plan_node.nodeName() == "Exchange":
            yield plan_node
        for i in range(plan_node.children().size()):
            yield from iter_exchanges(plan_node.children().apply(i))

    return list(iter_exchanges(df._jdf.queryExecution().executedPlan().initialPlan()))


class TestPlans:
    def test_daily_mart_reads_three_columns_and_shuffles_once(
        self, spark, typical, plan_of
    ):
        plan = plan_of(flights.build_local_daily_mart(spark, typical))
        assert (
            "<status:string,scheduled_departure:timestamp,actual_departure:timestamp>"
            in plan
        )
        assert steps(plan, "Exchange") == 1 and steps(plan, "HashAggregate") == 2

    def test_route_stats_shuffle_only_three_counts_per_route_and_delay(
        self, spark, typical
    ):
        shuffles = find_shuffle_nodes(flights.route_stats(spark, typical))
        assert [shuffle.schema().length() for shuffle in shuffles] == [5, 5]

    def test_null_filters_are_pushed_down(self, spark, typical, plan_of):
        plan = plan_of(flights.incomplete_flights(spark, typical))
        assert re.search(r"PushedFilters: .*IsNull\(scheduled_departure\)", plan)

    @pytest.mark.parametrize("query", [flights.most_delayed, catalog.largest_tables])
    def test_top_k_applies_partial_limit_before_shuffle(
        self, spark, typical, plan_of, query
    ):
        assert "row_number(), 10, Partial" in plan_of(query(spark, typical))

    @pytest.mark.parametrize("query", [runs.run_lineage, runs.table_freshness])
    def test_payload_is_parsed_once(self, spark, typical, plan_of, query):
        assert plan_of(query(spark, typical)).count("parseJson") == 1

    def test_dump_lines_are_decoded_without_a_shuffle(self, spark, typical, plan_of):
        plan = plan_of(dumps.load_typed_rows(spark, typical))
        assert steps(plan, "Exchange") == 0 and steps(plan, "BroadcastHashJoin") == 2
        assert plan.count("split(line_text") == 2

    def test_catalog_scan_reshuffles_columns_only_for_missing_tables(
        self, spark, typical, monkeypatch
    ):
        shuffles, original_replace = [], Warehouse.replace

        def spy_replace(warehouse, name, df):
            shuffles.extend(find_shuffle_nodes(df))
            return original_replace(warehouse, name, df)

        monkeypatch.setattr(Warehouse, "replace", spy_replace)
        with overridden(spark, LARGE_DATA_SETTINGS):
            catalog.run_catalog_scan(spark, typical)
        column_shuffles = [
            shuffle
            for shuffle in shuffles
            if "column_name" in shuffle.schema().catalogString()
        ]
        assert sorted(
            "LeftAnti" in shuffle.treeString() for shuffle in column_shuffles
        ) == [False, False, True]


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Write skewed tables where one flight, job, dataset, model and table each account for half the rows."""
    rng = Random(2)

    def make_random_flight():
        flight_id = rng.choice([7, rng.randrange(2_000)])
        status = rng.choice(["Arrived"] * 30 + ["Delayed", None])
        return flight(flight_id, status, f"2026-01-{rng.randint(10, 28)}")

    def generate_run_events(run_id):
        job, inputs, outputs = (
            rng.choice(["hot", str(rng.randrange(50))]) for _ in range(3)
        )
        start = at("2026-08-14") + timedelta(minutes=rng.randrange(900))
        end = start + timedelta(seconds=rng.expovariate(1 / 60))
        end_state = rng.choice(["COMPLETE", "FAIL"])
        yield make_event(
            run_id, "START", start.time().isoformat(), inputs=inputs, job=job
        )
        yield make_event(
            run_id, end_state, end.time().isoformat(), outputs=outputs, job=job
        )

    def make_node(index):
        if index % 2:
            return node(f"s{index}", resource_type="source", fqn=hub_fqn)
        return node(f"m{index}", f"hub m{index // 4 * 2}")

    hub_fqn = "demo_postgres.demo.bookings.hub"
    hub_node = node("hub", "m0", meta=(None, True, None), fqn=hub_fqn)
    update_time = at("2026-02-01")
    tables = {
        "flights": [make_random_flight() for _ in range(5_000)],
        "flight_updates": [
            (i, update_time, i % 97 == 0, *make_random_flight()) for i in range(5_000)
        ],
        "model_nodes": [hub_node, *map(make_node, range(4_000))],
        "db_schemas": [(1, "demo", "bookings")],
        "db_relations": [(1, 1, "hub", "r", 0.0, None)],
        "db_columns": [(1, 1, "day", "date", None)],
        "run_events": make_deliveries(
            *(e for run_id in range(5_000) for e in generate_run_events(str(run_id)))
        ),
    }
    return write_tables(tmp_path_factory.mktemp("skewed"), tables)


@pytest.fixture
def rows_made_by(monkeypatch):
    """Patch a function that returns a DataFrame of pairs to record the row count of each call."""

    def install_spy(module, function_name):
        row_counts = []
        original = getattr(module, function_name)

        def spy(*args):
            row_counts.append((pairs_df := original(*args)).count())
            return pairs_df

        monkeypatch.setattr(module, function_name, spy)
        return row_counts

    return install_spy


def test_transitive_closure_bounds_intermediate_rows_on_layered_graph(
    frame, rows_made_by
):
    rng, width = Random(1), 100
    edges = [
        (layer * width + parent, (layer + 1) * width + table)
        for layer in range(11)
        for table in range(width)
        for parent in rng.sample(range(width), 3)
    ]
    ancestors = defaultdict(set)
    for parent, table in edges:
        ancestors[table] |= {parent, *ancestors[parent]}
    join_row_counts = rows_made_by(paths, "_extended")
    closure_size = paths.transitive_closure(
        frame(edges, "upstream int, downstream int")
    ).count()
    assert closure_size == sum(map(len, ancestors.values()))
    assert sum(join_row_counts) < 3.5 * closure_size


def test_candidate_pairs_grow_near_linearly_for_large_overlapping_sets(
    frame, rows_made_by
):
    pair_counts = rows_made_by(similarity, "_distinct_pairs")
    totals = []
    for size in (1_000, 4_000):
        sets = [
            (i, [*range(30), *Random(i).sample(range(30, 230), 10)])
            for i in range(size)
        ]
        similarity.find_similar_items(frame(sets, "id int, elements array<int>"))
        totals.append(sum(pair_counts) - sum(totals))
    assert totals[1] < 8 * totals[0] and totals[1] < 30 * 4_000
