"""Filters, sorts, top-k and row updates."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from martkit.scratch import estimate_size_bytes

# Spark does not create file splits smaller than this.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, starts no Python workers."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    structs = array(*(struct(*map(lit, row)) for row in rows)) if rows else lit(None)
    typed_structs = structs.cast(ArrayType(row_type.toNullable()))
    return spark.range(1, numPartitions=1).select(inline(typed_structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregates_as_rows(rows: DataFrame, struct_exprs: Sequence[str]) -> DataFrame:
    """Evaluate SQL structs of global aggregates in a single scan and return one row per struct."""
    return rows.selectExpr(f"array({', '.join(struct_exprs)}) AS results").select(
        inline("results")
    )


def filter_by_patterns(
    rows: DataFrame, column: str, patterns: Iterable[str]
) -> DataFrame:
    """Keep rows where `column` fully matches at least one of the regular expressions."""
    conditions = (col(column).rlike(rf"\A(?:{pattern})\z") for pattern in patterns)
    return rows.filter(reduce(lambda left, right: left | right, conditions, lit(False)))


def desc_nulls_first(*columns: str) -> list[Column]:
    """Return a descending order with nulls first, as in PostgreSQL. Spark defaults to last."""
    return [F.desc_nulls_first(column) for column in columns]


def sort_desc(
    rows: DataFrame, *columns: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Sort by `columns` descending with nulls first, then by `tie_break` with nulls last."""
    return rows.orderBy(*desc_nulls_first(*columns), *map(asc_nulls_last, tie_break))


def top_k(
    rows: DataFrame, by: str, k: int = 10, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` rows with the largest `by`. Each task keeps only its local top `k`."""
    return rows.orderBy(desc_nulls_last(by), *map(asc_nulls_last, tie_break)).limit(k)


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return each group's first `k` rows by `order`, with a 1-based row number in `rank_column`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark limits each group to `k`
    rows per task before the shuffle, so a hot group costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by `order`. Unlike a window, it aggregates before the shuffle."""
    values = struct(*(name for name in rows.columns if name not in keys))
    first_row = min_by(values, struct(*order)).alias("_row")
    return rows.groupBy(*keys).agg(first_row).select(*keys, "_row.*")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by `order`. Also supports streaming DataFrames."""
    values = struct(*(name for name in rows.columns if name not in keys))
    last_row = max_by(values, struct(*order)).alias("_row")
    return rows.groupBy(*keys).agg(last_row).select(*keys, "_row.*")


def upsert(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `incoming` into `current` on `keys`, which must be unique on each side."""
    return current.join(incoming, list(keys), "left_anti").unionByName(incoming)


def update_where(
    rows: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    returning: Sequence[Column | str],
) -> tuple[DataFrame, DataFrame]:
    """Emulate `UPDATE ... RETURNING`: return all rows and a projection of the affected rows.

    `condition` and `assignments` are evaluated on the old values, and `returning` on the new ones.
    """
    is_matched = col("_hit")
    updated = rows.withColumn("_hit", condition).withColumns(
        {
            name: when(is_matched, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )
    return updated.drop("_hit"), updated.filter(is_matched).select(*returning)


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how many filters reference it.

    Predicate pushdown moves a filter below a projection by inlining the projected expression into
    each condition. A generator blocks the pushdown, even if it yields only one row.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a scan too small to give every core a split. Use before expensive parsing."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(rows) < cores * MIN_SPLIT_BYTES
    return rows.repartition(cores) if is_small else rows
