"""Tests for weighted source mixing."""

from collections import Counter

import pytest

from martkit.llm.mixing import (
    MixConfig,
    round_robin_weights,
    mix_sources,
    weights_by_name,
    plan_mix,
)
from martkit.session import overridden
from tests.compare import LARGE_DATA_SETTINGS, sort_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, tokenize_on_whitespace

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixConfig(round_robin_weights([1, 2, 3]))
# Each document has ten words. Sorted by code point, nulls last, the sources get weights 1, 2, 3, 1 and 2.
DOC_COUNTS_BY_SOURCE = {"Z": 190, "a": 2, "b": 38, "é": 50, None: 40}


@pytest.fixture(scope="module")
def docs(frame):
    sources = Counter(DOC_COUNTS_BY_SOURCE).elements()
    return frame(
        [(i, "word " * 10, source) for i, source in enumerate(sources)], SCHEMA
    )


def test_redistributes_excess_budget_and_meets_targets(docs):
    plan = plan_mix(docs, RECIPE).collect()
    # Source a hits its cap immediately; b only does so after receiving its share of a's excess budget.
    targets = {"Z": 500, "a": 60, "b": 1140, "é": 500, None: 1000}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {
        s: sum(row.taken for row in plan if row.source == s) for s in targets
    } == targets
    assert {row.taken for row in plan if row.source == "Z"} == {0, 10}
    assert max(row.taken for row in plan) == 30


def test_plan_depends_on_seed_but_not_partitioning(spark, docs):
    with overridden(spark, LARGE_DATA_SETTINGS):
        repartitioned_plan = collect_sorted_rows(plan_mix(docs.repartition(7), RECIPE))
    assert repartitioned_plan == collect_sorted_rows(plan_mix(docs, RECIPE))
    assert repartitioned_plan != collect_sorted_rows(
        plan_mix(docs, MixConfig(RECIPE.weighting, seed=1))
    )


def test_mix_prefixes_preserve_source_proportions(docs):
    config = MixConfig(weights_by_name({"Z": 3, None: 1}), budget=805)
    mixed_rows = mix_sources(docs, config).collect()
    assert [row.mix_offset for row in mixed_rows] == list(range(0, 800, 10))
    for end in range(4, 81, 4):
        assert Counter(row.source for row in mixed_rows[:end]) == {
            "Z": end * 3 // 4,
            None: end // 4,
        }


def test_handles_edge_case_documents(awkward_docs):
    plan = plan_mix(awkward_docs, RECIPE).collect()
    sizes = [(row[0], len(tokenize_on_whitespace(row[1]))) for row in EDGE_CASE_ROWS]
    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(sizes)
    assert [row.taken for row in plan if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert [row.taken for row in plan if row.doc_id == 5] == [90, 90]
    mixed_rows = mix_sources(awkward_docs, RECIPE).collect()
    assert {row[:-2] for row in mixed_rows} <= set(EDGE_CASE_ROWS)
    assert sum(len(tokenize_on_whitespace(row.text)) for row in mixed_rows) == sum(
        row.taken for row in plan
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(frame, rows):
    assert collect_sorted_rows(plan_mix(frame(rows, SCHEMA), RECIPE)) == [
        (1, None, 0, 0, 0, 0)
    ] * len(rows)
