"""Mix sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, once per epoch. A queued document's virtual
finish time is its source's cumulative word count, including that document, divided by the source's
target. Merging the queues by finish time keeps the sources in proportion throughout the mix, which
ends when the budget is exhausted (Demers, Keshav and Shenker, 1989).

Both running totals are computed over range partitions, so no source is confined to a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    struct,
    when,
)

from martkit.llm.blocks import NOT_SPACE, TokenizedBlock, map_texts
from martkit.llm.documents import doc_key, unpack_row, join_findings
from martkit.operators.ordered import OrderedGroups, add_row_numbers
from martkit.operators.skew import broadcast_or_salted_join, lookup_join
from martkit.scratch import checkpoint

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. `budget` is in words and defaults to the total word count of the input.

    The budget is allocated by weight, with each source capped at `max_epochs` times its size. Any
    excess is redistributed to the other sources. A null, zero or negative weight excludes a source.
    """

    weighting: Weighting
    budget: int | None = None
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_epochs < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "max_epochs must be positive, and the budget must not be negative"
            )


def weights_by_name(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches documents with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [when(col("source").eqNullSafe(name), w) for name, w in weights.items()]
        return sources.withColumn("weight", coalesce(*cases, lit(others)))

    return add_weights


def round_robin_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in `cycle` round-robin to the sources, sorted by name with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(sources.orderBy(asc_nulls_last("source")), "number")
        weights = array(*map(lit, cycle))
        return numbered.withColumn(
            "weight", get(weights, (col("number") - 1) % len(cycle))
        )

    return add_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words to sample from each row of `docs`, which must have a `source` column.

    The result has `doc_id`, `source`, `size` (whitespace-delimited words), `source_size`, `target`
    (the source's allocation in words) and `taken` (words sampled, including repeats). A source
    undershoots its target by less than one document. Other sources use the remainder, so they may
    slightly exceed their targets. The plan is deterministic.

    Null is treated as a separate source. Null and blank texts have size 0 and are never sampled.
    Rows with the same id, source and text all count, and are sampled together.
    """
    row_sizes = checkpoint(_sizes(docs))
    with_targets = _add_source_targets(_count_duplicate_rows(row_sizes), config)
    plan = with_targets.join(
        _sample_documents(with_targets, config), ["doc", "queue"], "left"
    )
    return lookup_join(
        row_sizes.drop("size"), plan, ["doc", "queue"], "inner"
    ).selectExpr(
        "doc.doc_id",
        "queue.source",
        "size",
        "source_size",
        "target",
        "size * nvl(array_size(draws), 0) AS taken",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix from `plan_mix` in training order, emitting a row each time it is sampled.

    `epoch` numbers a row's repeats from 1, and `mix_offset` is the number of preceding words.
    """
    draws = _sample_documents(
        _add_source_targets(_count_duplicate_rows(_sizes(docs)), config), config
    )
    sampled = join_findings(docs, draws, "inner").filter("row.source <=> queue.source")
    ordered = sampled.selectExpr("row", "inline(draws)").orderBy("mix_offset")
    return unpack_row(ordered, epoch=col("epoch"), mix_offset=col("mix_offset"))


def _sizes(docs: DataFrame) -> DataFrame:
    """Return each row's `doc`, `queue` (its source as a non-null join key) and `size` in words."""
    word_count = map_texts(
        lambda texts: pa.array(TokenizedBlock(texts, NOT_SPACE).counts), "bigint"
    )
    keyed_docs = docs.select(doc_key(), struct("source").alias("queue"), "text")
    return keyed_docs.select("doc", "queue", word_count.alias("size"))


def _count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's number of occurrences in `copies`."""
    return checkpoint(df.groupBy(*df.columns).agg(expr("count(*) AS copies")))


def _add_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add the `source_size` and `target` of each document's source, and the total `budget`."""
    source_sizes = doc_sizes.groupBy("queue.source").agg(
        expr("sum(size * copies) AS source_size")
    )
    sources = checkpoint(
        config.weighting(source_sizes).selectExpr(
            "struct(source) AS queue",
            "source_size",
            "greatest(double(weight), 0D) AS weight",
            f"{config.max_epochs} * source_size AS supply",
        )
    )
    budget = config.budget
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    target = least("supply", col("weight") * _solve_words_per_weight(sources, budget))
    targets = sources.select("queue", "source_size", target.alias("target"))
    return broadcast_or_salted_join(doc_sizes, targets, ["queue"]).withColumn(
        "budget", lit(budget)
    )


def _solve_words_per_weight(sources: DataFrame, budget: int) -> float:
    """Solve for the words allocated per unit of weight by water-filling.

    The excess from capped sources is redistributed until no further source reaches its cap.
    """
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("supply") <= col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("supply")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _sample_documents(docs_with_targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return each sampled `doc` and `queue`, with the epoch and offset of each of its `draws`."""
    candidates = (
        docs_with_targets.filter("size > 0 AND target > 0")
        .selectExpr("*", f"explode(sequence(1, {config.max_epochs})) AS epoch")
        .selectExpr(
            "doc",
            "queue",
            "target",
            "budget",
            "epoch",
            "size * copies AS words",
            f"xxhash64({config.seed}, epoch, doc) AS lot",
        )
    )
    queues = OrderedGroups.in_ranges(candidates, ["queue"], ["epoch", "lot", "doc"])
    with_finish_time = queues.with_running_sum("sent", col("words")).rows.selectExpr(
        "* EXCEPT (sent, target)", "sent / target AS finish_time"
    )
    merged = OrderedGroups.in_ranges(
        with_finish_time, [], ["finish_time", "lot", "queue"]
    )
    return (
        merged.with_running_sum("spent", col("words"))
        .rows.filter("spent <= budget")
        .groupBy("doc", "queue")
        .agg(expr("collect_list(struct(epoch, spent - words AS mix_offset)) AS draws"))
    )
