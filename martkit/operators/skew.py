"""Skew-resistant joins that stay parallel when one key accounts for a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from martkit.operators.sketches import MAX_TRACKED_ITEMS, frequent_values
from martkit.scratch import checkpoint_and_check_broadcastable
from martkit.session import get_shuffle_partitions

# A key with fewer rows than this is not worth splitting, regardless of its share.
MIN_HOT_ROWS = 1_000


@dataclass(frozen=True)
class HotKeys:
    """Key values that would each fill at least half a shuffle partition.

    They only affect partitioning, so false positives and false negatives never change results.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...]

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> "HotKeys":
        """Detect hot keys in a single scan of the key columns. Only sketches are shuffled."""
        min_share = 1 / (2 * get_shuffle_partitions(df.sparkSession))
        frequent_keys = frequent_values(df, xxhash64(*columns), min_share)
        hot_key_rows = frequent_keys.filter(f"approx_count >= {MIN_HOT_ROWS}").take(
            MAX_TRACKED_ITEMS
        )
        return cls(tuple(columns), tuple(sorted(row.value for row in hot_key_rows)))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain_row(self) -> Column:
        """Return a non-null predicate that is true when a row's key is hot."""
        return xxhash64(*self.columns).isin(*self.hashes)

    def having(self, df: DataFrame, condition: Column) -> "HotKeys":
        """Keep hot keys that satisfy an aggregate `condition` evaluated over all their rows in `df`.

        Keys with colliding hashes are evaluated together, consistent with `contain_row`.
        """
        by_hash = df.filter(self.contain_row()).groupBy(xxhash64(*self.columns))
        results = by_hash.agg(condition).collect()
        return HotKeys(
            self.columns,
            tuple(sorted(key_hash for key_hash, is_met in results if is_met)),
        )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join a large `df` to a `lookup` with few rows per key, salting the hot keys of `df`.

    The salt is derived from the input partition ID, which spreads even identical rows and is stable
    across task retries. Only lookup rows with a hot key are replicated. Unless `hot_keys` is given,
    `df` is scanned for hot keys first, so it should be cheap to read.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of lookup rows")
    if df.select(*on).dtypes != lookup.select(*on).dtypes:
        raise TypeError(
            "keys of different types hash differently; cast them to one type first"
        )
    if hot_keys is None:
        hot_keys = HotKeys.find(df, on)
    if not hot_keys:
        return df.join(lookup, list(on), how)
    num_salts = when(
        hot_keys.contain_row(), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(spark_partition_id(), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join by broadcast if the measured size of `lookup` is small, else by `lookup_join`."""
    checkpointed_lookup, is_broadcastable = checkpoint_and_check_broadcastable(lookup)
    if is_broadcastable:
        return df.join(broadcast(checkpointed_lookup), list(on))
    return lookup_join(df, checkpointed_lookup, on, "inner")


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping key, allowing AQE to split skewed partitions.

    Spark applies skew join optimization only if both sides come directly from a shuffle, but a
    regular join reuses the aggregate's partitioning. A null-safe comparison hashes differently,
    which forces a shuffle on both sides. No upfront scan is needed, which suits joins in a loop.
    """
    keyed_aggregate = aggregate.withColumnRenamed(on, "_key").filter("_key IS NOT NULL")
    return df.join(keyed_aggregate, expr(f"`{on}` <=> _key"), how).drop("_key")
