"""Compute exact medians from histograms, without collecting or sorting a group's raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, shiftright, when


def flag_median_rows(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add `is_middle`, flagging the one or two values that determine each group's median.

    `histogram` has one row per key and value, with its frequency in `count_col`. Also adds
    `group_size` and `places_before`, the cumulative count of smaller values. A task processes one
    row per distinct value of a group, so this suits low-cardinality values.
    """
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return histogram.withColumns(
        {
            "group_size": F.sum(count_col).over(group_window),
            "places_before": F.sum(count_col).over(running_window) - col(count_col),
        }
    ).withColumn("is_middle", _contains_median(count_col))


def median_from_flagged(value_col: str) -> Column:
    """Return an aggregate that computes the median from the rows flagged by `flag_median_rows`."""
    return avg(when(col("is_middle"), col(value_col)))


def histogram_median(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the `median` and `group_size` of the non-null values per key. Suits low cardinality.

    `weight` optionally names a column of frequency weights. By default each row counts once.
    """
    frequency = F.sum(weight or lit(1)).alias("count")
    histogram = (
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).agg(frequency)
    )
    return _aggregate_medians(
        flag_median_rows(histogram, keys, value_col, "count"), keys, value_col
    )


def banded_median(
    df: DataFrame, keys: Sequence[str], value_col: str, band_bits: int = 20
) -> DataFrame:
    """Like `histogram_median`, but for non-null keys and high-cardinality integer values.

    Values are first counted in bands of width 2^`band_bits`; only the bands containing the median
    are then resolved value by value. The data per task depends on the range of a group's values,
    not on its row count. `df` is scanned twice.
    """
    banded = df.filter(col(value_col).isNotNull()).withColumn(
        "band", shiftright(value_col, band_bits)
    )
    median_bands = (
        flag_median_rows(banded.groupBy(*keys, "band").count(), keys, "band", "count")
        .filter("is_middle")
        .select(*keys, "band", "group_size", col("places_before").alias("before_band"))
    )
    running_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    preceding_count = (
        col("before_band") + F.sum("count").over(running_window) - col("count")
    )
    candidates = (
        banded.groupBy(*keys, "band", value_col)
        .count()
        .join(median_bands, [*keys, "band"])
        .withColumn("places_before", preceding_count)
        .withColumn("is_middle", _contains_median("count"))
    )
    return _aggregate_medians(candidates, keys, value_col)


def _contains_median(count_col: str) -> Column:
    cumulative_sql = f"places_before + `{count_col}`"
    return expr(
        f"`{count_col}` > 0 AND group_size BETWEEN 2 * places_before AND 2 * ({cumulative_sql})"
    )


def _aggregate_medians(
    flagged_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    return flagged_df.groupBy(*keys).agg(
        median_from_flagged(value_col).alias("median"),
        F.max("group_size").alias("group_size"),
    )
