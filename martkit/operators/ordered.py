"""Skew-resistant running aggregates that never send a whole large group to a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from martkit.operators.skew import HotKeys
from martkit.scratch import checkpoint

_UNSLICED = -1


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null `keys` and sorted ascending by `order`, which must have no ties.

    A window function processes each group in a single task. To avoid that, a hot group is first
    split into consecutive slices, one per range partition. Windows run per slice, and the result
    is combined with a carry-over aggregate of the preceding slices. Other groups are not split and
    need only one regular window.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> "OrderedGroups":
        """Build ordered groups from `df`, scanning it for hot keys unless `hot_keys` is given."""
        if hot_keys is None:
            hot_keys = HotKeys.find(df, keys)
        sliced = df.withColumn("_slice", lit(_UNSLICED))
        if hot_keys:
            hot_slices = cls.in_ranges(
                df.filter(hot_keys.contain_row()), keys, order
            ).sliced
            sliced = sliced.filter(~hot_keys.contain_row()).unionByName(hot_slices)
        return cls(sliced, tuple(keys), tuple(order))

    @classmethod
    def in_ranges(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition `df` when all its groups are large. Empty `keys` means a single group."""
        partitioned = df.repartitionByRange(*keys, *order)
        # Range boundaries can change between evaluations, so checkpoint the slice assignment.
        sliced = checkpoint(partitioned.withColumn("_slice", spark_partition_id()))
        return cls(sliced, tuple(keys), tuple(order))

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added so far."""
        return self.sliced.drop("_slice")

    def with_last_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null `value` from the group's preceding rows, or null if none exists."""
        sort_key = when(value.isNotNull(), struct(*self.order))
        carry_df = self._with_carry(
            max_by(value, sort_key), lambda col: last(col, True)
        )
        slice_last = last(value, True).over(self._slice_up_to(-1))
        return self._with(carry_df, name, coalesce(slice_last, "_carry"))

    def with_running_count(self, name: str, condition: Column) -> "OrderedGroups":
        """Add a per-group running count of rows matching `condition`, including the current row."""
        return self.with_running_sum(name, when(condition, 1).otherwise(0))

    def with_running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add a per-group running sum of a non-null `value`, including the current row."""
        carry_df = self._with_carry(F.sum(value), F.sum)
        slice_sum = F.sum(value).over(self._slice_up_to(Window.currentRow))
        return self._with(carry_df, name, slice_sum + coalesce("_carry", lit(0)))

    def _slice_up_to(self, frame_end: int) -> WindowSpec:
        window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        return window.rowsBetween(Window.unboundedPreceding, frame_end)

    def _with_carry(
        self, slice_agg: Column, combine: Callable[[str], Column]
    ) -> DataFrame:
        """Add `_carry`, the combined aggregate of the preceding slices in each row's group."""
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry = combine("_summary").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        carries = (
            self.sliced.filter(f"_slice != {_UNSLICED}")
            .groupBy(*self.keys, "_slice")
            .agg(slice_agg.alias("_summary"))
            .select(*self.keys, "_slice", carry.alias("_carry"))
            .filter("_carry IS NOT NULL")
        )
        # Only a slice's first group can start in an earlier slice, so the broadcast side has at
        # most one row per partition.
        return self.sliced.join(broadcast(carries), [*self.keys, "_slice"], "left")

    def _with(self, carry_df: DataFrame, name: str, value: Column) -> "OrderedGroups":
        return replace(self, sliced=carry_df.withColumn(name, value).drop("_carry"))


def add_row_numbers(sorted_df: DataFrame, name: str) -> DataFrame:
    """Add 1-based row numbers to a sorted DataFrame without shuffling it to a single partition."""
    # The generated ID is consecutive within a partition.
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Collects only one row per partition.
    partition_stats = (
        indexed_df.groupBy("_part").agg(F.min("_id"), count("_id")).collect()
    )
    offsets, next_number = [], 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets += [0] * (partition_id - len(offsets)) + [next_number - first_id]
        next_number += row_count
    offset_sql = f"CAST(array({', '.join(map(str, offsets))}) AS array<bigint>)[_part]"
    return indexed_df.select(
        expr(f"_id + {offset_sql}").alias(name), *sorted_df.columns
    )
