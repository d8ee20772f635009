"""Build a distributed suffix array over many sequences and use it to find repeated substrings.

Each input row has a unique bigint `sequence` and `symbols`, an array of non-negative bigints.
One suffix is earlier than another if its (`sequence`, `offset`) is smaller. No task holds more
than one whole sequence or one block of the suffix array at a time.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema

from martkit.operators.ordered import add_row_numbers
from martkit.operators.relational import union_all
from martkit.operators.skew import MIN_HOT_ROWS, HotKeys, join_aggregate, lookup_join
from martkit.scratch import checkpoint, checkpoint_iteration
from martkit.session import get_shuffle_partitions

# Suffixes per block in the first sweep of an interval. Each later pass grows blocks by this factor.
SWEEP_BLOCK_SIZE = 256


def longest_earlier_matches(
    sequences: DataFrame, sweep_block: int = SWEEP_BLOCK_SIZE
) -> DataFrame:
    """Return the `length` of the longest previous factor at each `sequence` and `offset`.

    This is the longest prefix shared with any earlier suffix. Suffixes with no match are omitted.
    """
    suffixes = rank_suffixes(sequences)
    suffix_array = build_suffix_array(suffixes)
    first_occurrences = suffix_array.selectExpr(
        "ranks", "struct(sequence, offset) AS first"
    )
    duplicate_matches = (
        lookup_join(suffixes, first_occurrences, ["ranks"], "inner")
        .where("struct(sequence, offset) != first")
        .selectExpr("sequence", "offset", "remaining AS length")
    )
    prefix_matches = _sweep_intervals(add_lcp(suffix_array, sequences), sweep_block)
    return duplicate_matches.unionByName(prefix_matches)


def rank_suffixes(sequences: DataFrame) -> DataFrame:
    """Return each suffix's `sequence`, `offset`, `remaining` length and sort key `ranks`.

    Uses prefix doubling (Manber and Myers, 1993): `ranks[k]` orders the suffix by its first 2**k
    symbols and is derived from the previous ranks of the two halves. The array stops growing once
    the suffix is unique or exhausted, so equal arrays imply equal suffixes. A sequence leaves the
    loop once all of its arrays are final.
    """
    offset_window = Window.partitionBy("sequence").orderBy("offset")
    suffixes = sequences.selectExpr(
        "sequence", "size(symbols) AS size", "posexplode(symbols) AS (offset, rank)"
    ).selectExpr(
        "* EXCEPT (size)",
        "size - offset AS remaining",
        "array(rank) AS ranks",
        "true AS tied",
    )
    finished, prefix_length = [], 1
    while True:
        window_columns = {
            "next_rank": lead("rank", prefix_length, -1).over(offset_window),
            "open": F.max("tied").over(Window.partitionBy("sequence")),
        }
        paired, metrics = checkpoint_iteration(
            suffixes.withColumns(window_columns), open="count_if(open)"
        )
        finished.append(
            paired.where("NOT open").select("sequence", "offset", "remaining", "ranks")
        )
        if not metrics["open"]:
            return union_all(finished)
        prefix_length *= 2
        suffixes = _double_prefix_ranks(
            paired.where("open"), metrics["open"], prefix_length
        )


def build_suffix_array(suffixes: DataFrame) -> DataFrame:
    """Deduplicate suffixes, keeping the earliest occurrence, and add their sorted `index`."""
    distinct = suffixes.groupBy("ranks").agg(
        expr("min(struct(sequence, offset)) AS first")
    )
    return add_row_numbers(
        distinct.select("ranks", "first.*").orderBy("ranks"), "index"
    )


def add_lcp(suffix_array: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add `lcp`, the length of the longest common prefix with the previous entry of `suffix_array`.

    If the first k ranks match, the suffixes share at least 2**(k-1) symbols and fewer than twice
    that. The rest is compared directly in the sequences, once for all adjacent pairs in a repeat.
    """
    predecessors = suffix_array.selectExpr(
        "index + 1 AS index",
        "ranks AS other_ranks",
        "sequence AS other",
        "offset AS other_offset",
    )
    common_ranks_sql = _common_prefix_length_sql("ranks", "other_ranks")
    adjacent_pairs = checkpoint(
        suffix_array.join(predecessors, "index", "left").selectExpr(
            *suffix_array.columns,
            "other",
            "other_offset - offset AS shift",
            f"nvl(shiftleft(1L, {common_ranks_sql}) div 2, 0) AS known",
        )
    )
    repeats = (
        adjacent_pairs.where("known > 1")
        .withColumn("start", expr("(offset div known + 1) * known"))
        .groupBy("sequence", "other", "shift", "known", "start")
        .agg(expr("collect_list(struct(index, ranks, offset)) AS members"))
    )
    for side, start in (("sequence", "start"), ("other", "start + shift")):
        repeats = repeats.join(
            sequences.selectExpr(f"sequence AS {side}", "symbols"), side
        )
        slice_sql = f"slice(symbols, int({start}) + 1, int(2 * known)) AS {side}_rest"
        repeats = repeats.selectExpr("* EXCEPT (symbols)", slice_sql)
    match_end = expr(
        f"start + {_common_prefix_length_sql('sequence_rest', 'other_rest')}"
    )
    compared = (
        repeats.withColumn("end", match_end)
        .selectExpr("sequence", "end", "inline(members)")
        .selectExpr(*suffix_array.columns, "end - offset AS lcp")
    )
    return (
        adjacent_pairs.where("known <= 1")
        .selectExpr(*suffix_array.columns, "known AS lcp")
        .union(compared)
    )


def _double_prefix_ranks(
    paired: DataFrame, num_rows: int, prefix_length: int
) -> DataFrame:
    """Rank suffixes by their first `prefix_length` symbols, sorting only the distinct rank pairs."""
    rank_pairs = (
        paired.groupBy("rank", "next_rank").count().orderBy("rank", "next_rank")
    )
    # Detect hot keys from the pair counts. This threshold yields at most two per shuffle partition.
    hot_threshold = max(
        num_rows // (2 * get_shuffle_partitions(paired.sparkSession)), MIN_HOT_ROWS
    )
    ranked, metrics = checkpoint_iteration(
        rank_pairs.withColumn("new_rank", monotonically_increasing_id()),
        hot=f"collect_list(if(count >= {hot_threshold}, xxhash64(rank, next_rank), NULL))",
    )
    hot_keys = HotKeys(("rank", "next_rank"), tuple(sorted(metrics["hot"])))
    return lookup_join(paired, ranked, hot_keys.columns, "inner", hot_keys).selectExpr(
        "sequence",
        "offset",
        "remaining",
        "new_rank AS rank",
        "if(tied, array_append(ranks, new_rank), ranks) AS ranks",
        f"count > 1 AND remaining >= {prefix_length} AS tied",
    )


def _common_prefix_length_sql(left: str, right: str) -> str:
    """Build SQL for the length of the common prefix of two arrays."""
    matches_sql = f"array_append(zip_with({left}, {right}, (a, b) -> a <=> b), false)"
    return f"int(array_position({matches_sql}, false) - 1)"


def _sweep_intervals(suffix_array: DataFrame, sweep_block: int) -> DataFrame:
    """Find each suffix's longest earlier match by sweeping the intervals with positive `lcp`."""
    entries = checkpoint(
        suffix_array.selectExpr("* EXCEPT (ranks)", "ranks[0] AS interval")
    )
    intervals = entries.groupBy("interval").agg(
        F.min("index").alias("first"), count("*")
    )
    intervals = intervals.toDF("interval", "first", "size").where("size > 1")
    pending = join_aggregate(entries, intervals, "interval").selectExpr(
        "* EXCEPT (index, first)", "index - first AS index", "bigint(NULL) AS length"
    )
    resolved, block_size = [], sweep_block
    while True:
        blocks = pending.withColumns(
            {
                "block": expr(f"index div {block_size}"),
                "whole": col("size") <= block_size,
            }
        )
        swept, metrics = checkpoint_iteration(
            _sweep_blocks(blocks), pending="count_if(length IS NULL)"
        )
        resolved.append(
            swept.where("length > 0").select("sequence", "offset", "length")
        )
        if not metrics["pending"]:
            return union_all(resolved)
        pending = swept.where("length IS NULL")
        block_size = block_size * sweep_block


def _sweep_blocks(blocks: DataFrame) -> DataFrame:
    schema = to_arrow_schema(blocks.schema)

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = (suffix for batch in batches for suffix in batch.to_pylist())
        by_block = groupby(suffixes, itemgetter("interval", "block"))
        swept = (
            suffix for _, block in by_block for suffix in _sweep_single_block(block)
        )
        for rows in batched(swept, 10_000):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    sorted_blocks = blocks.repartition("interval", "block").sortWithinPartitions(
        "interval", "index"
    )
    return sorted_blocks.mapInArrow(sweep_partition, blocks.schema)


def _sweep_single_block(block: Iterable[dict]) -> Iterator[dict]:
    """Set `length` for every suffix that can be resolved within a single block.

    A suffix between two earlier ones has its longest earlier match with one of them, so it can be
    popped (Crochemore and Ilie, 2008). The positions left on the stack first decrease and then
    increase. If the block covers its whole interval, those suffixes are resolved too; otherwise
    they are carried over to a larger block in the next pass.
    """
    position = itemgetter("sequence", "offset")
    stack = []
    for suffix in block:
        while len(stack) > 1 and position(stack[-2]) < position(stack[-1]) > position(
            suffix
        ):
            popped = stack.pop()
            yield popped | {"length": max(popped["lcp"], suffix["lcp"])}
            suffix["lcp"] = min(popped["lcp"], suffix["lcp"])
        stack.append(suffix)
    if stack[0]["whole"]:
        for previous, current in zip(stack, stack[1:]):
            yield max(previous, current, key=position) | {"length": current["lcp"]}
    else:
        yield from stack
