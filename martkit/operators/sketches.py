"""Approximate aggregations that use fixed-size sketches to avoid shuffling all values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from martkit.functions.aggregates import row_count, sum_or_zero

# 2^14 registers: at most 8 kB per sketch, with a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# A frequency sketch of this many items overcounts by less than 1 in 4,000 of all rows.
MAX_TRACKED_ITEMS = 10_000
# Global sketches are first merged into this many groups, so that no single task has to merge a
# sketch from every input split.
NUM_MERGE_GROUPS = 64


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values in a column of any type."""
    # Hashing also preserves the empty string, which the sketch would otherwise skip.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)


def merged_distinct_count(sketch_column: str) -> Column:
    """Merge a group's sketches and return the estimated distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_column))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute `row_count`, `null_count` and `approx_distinct` in one scan, one row per column."""
    partial_aggs = [row_count().alias("rows")]
    final_aggs = []
    for index, name in enumerate(df.columns):
        nulls_column = f"nulls_{index}"
        sketch_column = f"sketch_{index}"
        partial_aggs += [
            count_if(isnull(name)).alias(nulls_column),
            distinct_sketch(name).alias(sketch_column),
        ]
        final_aggs.append(
            struct(
                lit(name).alias("column_name"),
                sum_or_zero("rows").alias("row_count"),
                sum_or_zero(nulls_column).alias("null_count"),
                merged_distinct_count(sketch_column).alias("approx_distinct"),
            )
        )
    partials = _add_merge_group(df).groupBy("_group").agg(*partial_aggs)
    return partials.agg(array(*final_aggs).alias("profiles")).select(inline("profiles"))


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return `value` and `approx_count` for non-null values with a share of about `min_share` or more.

    Counts are never underestimated, and are overestimated by less than 1 in 4,000 of all non-null
    values. There are no false negatives when `min_share` is at least 1 in 2,000.
    """
    values = df.select(value.alias("value")).filter("value IS NOT NULL")
    partials = (
        _add_merge_group(values)
        .groupBy("_group")
        .agg(
            expr("count(*) AS total"),
            expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_ITEMS}) AS sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches is an error.
    merged = partials.groupBy(lit(True)).agg(
        expr("sum(total) AS total"),
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch"),
    )
    return (
        merged.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_ITEMS}))"
        )
        .filter(f"count >= floor(total * {min_share:e})")
        .selectExpr("item AS value", "count AS approx_count")
    )


def _add_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_group", expr(f"pmod(spark_partition_id(), {NUM_MERGE_GROUPS})")
    )
