"""Test the generic operators against naive reference implementations."""

import statistics
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnan,
    lag,
    last,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from martkit.operators import relational
from martkit.operators.checks import (
    BrokenChecksError,
    Check,
    find_duplicate_keys,
    find_null_rows,
    run_checks,
)
from martkit.operators.medians import histogram_median, banded_median
from martkit.operators.ordered import OrderedGroups, add_row_numbers
from martkit.operators.skew import HotKeys, join_aggregate, lookup_join
from martkit.session import overridden
from tests.compare import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    sort_rows,
    collect_sorted_rows,
)


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 12,000 rows, half of which have key 0."""
    df = spark.range(12_000, numPartitions=16)
    return df.selectExpr("if(id % 2 = 0, 0, id % 501) AS k", "id")


def compute_largest_share(df, group_cols):
    counts = [row["count"] for row in df.groupBy(*group_cols).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.usefixtures("as_if_large")
class TestHotKeys:
    def test_detects_only_the_hot_key(self, skewed):
        hot_keys = HotKeys.find(skewed, ["k"])
        assert collect_sorted_rows(
            skewed.filter(hot_keys.contain_row()).select("k").distinct()
        ) == [(0,)]
        assert not HotKeys.find(skewed, ["id"])
        assert not HotKeys.find(skewed.limit(0), ["k"])

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    @pytest.mark.parametrize("first_key", [0, 1])
    def test_salted_join_matches_plain_join(self, spark, skewed, how, first_key):
        df = skewed.withColumn("k", nullif("k", lit(7)))
        lookup_df = spark.range(first_key, 300).selectExpr("id AS k", "id * 2 AS v")
        assert_same_rows(
            lookup_join(df, lookup_df, ["k"], how), df.join(lookup_df, "k", how)
        )

    def test_rejects_mismatched_join_key_types(self, skewed):
        with pytest.raises(TypeError):
            lookup_join(skewed, skewed.selectExpr("int(k) AS k").distinct(), ["k"])

    def test_join_aggregate_drops_null_keys(self, frame):
        df = frame([(1,), (None,)], "k int")
        assert collect_sorted_rows(
            join_aggregate(df, df.groupBy("k").count(), "k")
        ) == [(1, 1)]

    def test_salting_distributes_identical_rows_across_partitions(self, spark, skewed):
        joined_df = lookup_join(
            skewed.select("k"), spark.range(501).toDF("k"), ["k"], "inner"
        )
        assert (
            compute_largest_share(
                joined_df.withColumn("task", spark_partition_id()), ["task"]
            )
            < 0.35
        )

    def test_join_aggregate_supports_aqe_skew_join(self, spark, skewed):
        skew_join_conf = {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
        with overridden(spark, skew_join_conf):
            joined_df = join_aggregate(skewed, skewed.groupBy("k").count(), "k")
            assert len(joined_df.collect()) == 12_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    @pytest.mark.parametrize("one_in", [3, 5_000])
    def test_sliced_groups_match_plain_window_functions(self, skewed, one_in):
        is_marked = col("id") % one_in == 0
        value = when(is_marked, col("id"))
        groups = OrderedGroups.of(skewed, ["k"], ["id"])
        result_df = (
            groups.with_last_before("last", value)
            .with_running_count("n", is_marked)
            .rows
        )
        window = Window.partitionBy("k").orderBy("id")
        expected_df = skewed.select(
            "*",
            lag(last(value, True).over(window)).over(window).alias("last"),
            count_if(is_marked).over(window).alias("n"),
        )
        assert_same_rows(result_df, expected_df)
        assert compute_largest_share(groups.sliced, ["k", "_slice"]) < 0.15

    def test_row_numbers_are_consecutive_across_partitions(self, skewed):
        numbered_df = add_row_numbers(skewed.orderBy(desc("id")), "n")
        assert (
            numbered_df.count()
            == numbered_df.filter("n = 12000 - id").count()
            == 12_000
        )
        assert add_row_numbers(skewed.limit(0).orderBy("id"), "n").isEmpty()


@pytest.mark.parametrize("band_bits", [None, 0, 3, 20])
def test_medians_are_exact(frame, band_bits):
    rng = Random(band_bits or 0)
    rows = [(key, rng.randint(-40, 40)) for key in range(1, 30) for _ in range(key)]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key].append(value)
    df = frame([*rows, (1, None), (99, None)], "k int, v bigint")
    if band_bits is None:
        medians_df = histogram_median(df, ["k"], "v")
    else:
        medians_df = banded_median(df, ["k"], "v", band_bits)
    expected = [
        (key, float(statistics.median(values)), len(values))
        for key, values in values_by_key.items()
    ]
    assert collect_sorted_rows(medians_df) == sort_rows(expected)


def test_filter_by_patterns_requires_full_match(frame):
    names_df = frame(
        [(n,) for n in ("raw", "raw\n", "raw_old", "Raw", "mart_1", None)], "n string"
    )
    matched_df = relational.filter_by_patterns(names_df, "n", ["^raw$", r"mart_\d"])
    assert collect_sorted_rows(matched_df) == [("mart_1",), ("raw",)]
    assert relational.filter_by_patterns(names_df, "n", []).isEmpty()


def test_sort_desc_and_top_k_order_nulls_and_break_ties(frame):
    df = frame(
        [(1, "b"), (None, "n"), (2, None), (2, "z"), (1, "a")], "v int, name string"
    )
    sorted_df = relational.sort_desc(df, "v", tie_break=["name"])
    assert [row.name for row in sorted_df.collect()] == ["n", "z", None, "a", "b"]
    top_df = relational.top_k(df, "v", 3, tie_break=["name"])
    assert [row.name for row in top_df.collect()] == ["z", None, "a"]


def test_upsert_is_idempotent(frame):
    current_df = frame([(1, "old"), (2, "old")], "k int, v string")
    incoming_df = frame([(2, None), (3, "new")], "k int, v string")
    upserted_df = relational.upsert(current_df, incoming_df, ["k"])
    assert collect_sorted_rows(upserted_df) == [(1, "old"), (2, None), (3, "new")]
    assert_same_rows(relational.upsert(upserted_df, incoming_df, ["k"]), upserted_df)


def test_update_where_matches_old_values_and_returns_new_values(frame):
    df = frame([(1, 10), (2, 20), (None, 30)], "a int, b int")
    assignments = {"a": col("b"), "b": col("a")}
    updated_df, matched_df = relational.update_where(
        df, col("a") == 1, assignments, ["a"]
    )
    assert collect_sorted_rows(updated_df) == [(10, 1), (2, 20), (None, 30)]
    assert collect_sorted_rows(matched_df) == [(10,)]


class TestChecks:
    def test_duplicate_keys_exclude_null_but_include_nan(self, frame):
        df = frame(
            [(None,), (None,), (float("nan"),), (float("nan"),), (1.0,)], "x double"
        )
        assert collect_sorted_rows(
            find_duplicate_keys(df, ["x"]).select(isnan("x"), "n_records")
        ) == [(1, 2)]

    def test_reports_one_failure_per_null_column(self, frame):
        df = frame([(None, None), ("", 1)], "a string, b int")
        assert collect_sorted_rows(find_null_rows(df, ["a", "b"])) == [
            ("a", None, None),
            ("b", None, None),
        ]

    def test_execution_error_does_not_stop_other_checks(self, spark):
        df = spark.range(3).selectExpr(
            "id", "if(id < 2, id, raise_error('bad page')) AS corrupt"
        )
        checks = [
            Check("t", "id", "unique"),
            Check("t", "corrupt", "unique"),
            Check("t", "absent", "not_null"),
            Check("unknown", "id", "not_null"),
        ]
        with pytest.raises(BrokenChecksError, match="unique on t.corrupt") as exc_info:
            run_checks(spark, {"t": df}, checks)
        assert collect_sorted_rows(exc_info.value.report) == [
            ("t", "absent", "not_null", None, False, None),
            ("t", "corrupt", "unique", None, False, None),
            ("t", "id", "unique", 0, True, 3),
            ("unknown", "id", "not_null", None, False, None),
        ]

    def test_rejects_unknown_check_kind(self):
        with pytest.raises(ValueError, match="unknown kind"):
            Check("t", "id", "positive")
