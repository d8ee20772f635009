"""Find benchmark passages in documents with a prefix-filtered set similarity join.

Each benchmark item is split into windows, and each window is treated as a set of word shingles. A
passage that contains enough of that set must contain one of its few rarest shingles, its prefix.
Only prefixes are joined to the corpus; length and position filters prune most candidates, and the
rest are verified word by word (Xiao, Wang, Lin and Yu, 2008).

The corpus is read twice, once to count shingles and once to find prefixes, and never shuffled.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    regexp_extract_all,
    row_number,
    translate,
)

from martkit.llm.blocks import (
    ALPHANUMERIC,
    HASH_MULTIPLIER,
    TokenizedBlock,
    build_list_array,
    map_texts,
    ngram_hashes,
)
from martkit.llm.documents import doc_key, exclude_docs
from martkit.operators.skew import broadcast_or_salted_join, join_aggregate
from martkit.scratch import checkpoint, scratch_table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOOM_NUM_HASHES = 3
BLOOM_BITS_PER_SHINGLE = 256
# 32 MB. A fuller Bloom filter passes more false positives to the join but does not affect results.
MAX_SIEVE_BITS = 2**28

_SHINGLE_HITS_SCHEMA = """struct<n_words: bigint, sightings: array<struct<
    shingle: string, position: bigint, context: string, context_start: bigint>>>"""


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for matching benchmark passages and flagging a document as contaminated.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    With a `min_containment` of 1, a passage must match a window exactly. With a lower value, a
    passage of the window's length must contain that fraction of its distinct shingles, in any order.
    """

    window_words: int = 13
    shingle_words: int = 5
    min_containment: float = 1.0
    min_hit_percent: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                f"sizes must be positive and containment within (0, 1]: {self}"
            )


def benchmark_overlap(
    docs: DataFrame, items: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per document describing its overlap with `items` (`item_id`, `text`).

    The columns are `doc_id`, `n_words`, `n_hit` (words inside matching passages), `spans` (those
    words as zero-based, end-exclusive ranges), `item_ids` (as sorted strings) and
    `contaminated`. Words are runs of letters and digits, with A-Z lowercased.

    Null and empty texts have no words, match nothing and are never contaminated. Duplicate
    documents and item ids count once. An item with a null id is matched but not listed.
    """
    return _compute_overlap(docs, items, rule).selectExpr(
        "doc.doc_id", "* EXCEPT (doc)"
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that `benchmark_overlap` flags as contaminated, leaving the rest unchanged."""
    return exclude_docs(
        docs, _compute_overlap(docs, items, rule).filter("contaminated")
    )


def _compute_overlap(docs: DataFrame, items: DataFrame, rule: OverlapRule) -> DataFrame:
    item_windows = checkpoint(_build_item_windows(items, rule))
    prefixes = checkpoint(
        _select_prefix_shingles(item_windows.select("window").distinct(), docs, rule)
    )
    max_window_length = prefixes.agg(F.max("length")).first()[0] or 0
    scanned_docs = scratch_table(
        _scan_shingle_hits(docs, _build_bloom_filter(prefixes), reach=max_window_length)
    )
    shingle_hits = scanned_docs.selectExpr("doc", "n_words", "inline(sightings)")
    matches = checkpoint(
        _verify_candidates(
            broadcast_or_salted_join(shingle_hits, prefixes, ["shingle"]), rule
        )
    )
    matched_items = (
        broadcast_or_salted_join(matches, item_windows, ["window"])
        .groupBy("doc")
        .agg(expr("sort_array(collect_set(item_id)) AS item_ids"))
    )
    return (
        scanned_docs.groupBy("doc")
        .agg(expr("max(n_words) AS n_words"))
        .join(_merge_match_spans(matches), "doc", "left")
        .join(matched_items, "doc", "left")
        .selectExpr(
            "doc",
            "n_words",
            "nvl(n_hit, 0) AS n_hit",
            "nvl(spans, array()) AS spans",
            "nvl(item_ids, array()) AS item_ids",
            f"nvl(100 * n_hit >= {rule.min_hit_percent} * n_words, false) AS contaminated",
        )
    )


def _ngrams_sql(words: str, size: str) -> str:
    """Return SQL for the n-grams of length `size`. `words` must have at least `size` elements."""
    return f"""transform(
        sequence(1, size({words}) - {size} + 1), i -> array_join(slice({words}, i, {size}), ' '))"""


def _build_item_windows(items: DataFrame, rule: OverlapRule) -> DataFrame:
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words")
    windows_sql = _ngrams_sql("words", f"least(size(words), {rule.window_words})")
    return (
        items.select(col("item_id").cast("string"), words)
        .filter("size(words) > 0")
        .selectExpr("item_id", f"explode({windows_sql}) AS window")
        .distinct()
    )


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match must contain at least one."""
    shingled_windows = (
        windows.selectExpr("window", "split(window, ' ') AS words")
        .selectExpr(
            "*",
            "size(words) AS length",
            f"least(length, {rule.shingle_words}) AS width",
        )
        .selectExpr(
            "window", "length", "width", f"{_ngrams_sql('words', 'width')} AS shingles"
        )
    )
    shingles = shingled_windows.selectExpr(
        "*",
        "size(array_distinct(shingles)) AS size",
        "explode(array_distinct(shingles)) AS shingle",
    ).selectExpr(
        "* EXCEPT (shingles)",
        "array_position(shingles, shingle) - 1 AS offset",
        f"ceil(size * {rule.min_containment}BD) AS needed",
    )
    shingles = checkpoint(shingles)
    corpus_hits = _scan_shingle_hits(
        docs, _build_bloom_filter(shingles), reach=0
    ).selectExpr("inline(sightings)")
    occurrences = corpus_hits.select("shingle").union(shingles.select("shingle"))
    rarest_first = Window.partitionBy("window").orderBy("count", "shingle")
    return (
        join_aggregate(shingles, occurrences.groupBy("shingle").count(), "shingle")
        .withColumn("rank", row_number().over(rarest_first))
        .filter("rank <= size - needed + 1")
        .select("shingle", "width", "window", "length", "offset", "needed")
    )


def _verify_candidates(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the `doc`, `window`, `start` and `end` of each matching passage around a prefix hit."""
    min_start = "greatest(0, position + width - length)"
    max_start = "least(position, greatest(0, n_words - length))"
    window_shingles = _ngrams_sql("window_words", "width")
    match_condition = f"size(array_intersect({window_shingles}, {_ngrams_sql('passage', 'width')})) >= needed"
    if rule.min_containment == 1:
        # An exact match requires the shingle at the same offset in the passage as in the window.
        min_start = f"greatest({min_start}, position - offset)"
        max_start = f"least({max_start}, position - offset)"
        match_condition += " AND passage = window_words"
    return (
        candidates.filter(
            f"n_words - width + 1 >= needed AND {min_start} <= {max_start}"
        )
        .selectExpr("*", f"explode(sequence({min_start}, {max_start})) AS start")
        .selectExpr(
            "*",
            "split(window, ' ') AS window_words",
            "slice(split(context, ' '), int(start - context_start) + 1, length) AS passage",
        )
        .filter(match_condition)
        .selectExpr("doc", "window", "start", "start + size(passage) AS end")
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's passages into `spans`, and count their words as `n_hit`."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("doc", "start")
        .agg(expr("max(end) AS end"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy("doc", "span")
        .agg(expr("min(start) AS start"), expr("max(end) AS end"))
        .groupBy("doc")
        .agg(
            expr("sum(end - start) AS n_hit"),
            expr("sort_array(collect_list(struct(start, end))) AS spans"),
        )
    )


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter of shingles, used to drop nearly all non-matching shingles map-side."""

    widths: list[int]
    bits: np.ndarray

    def slots(self, shingles: pa.Array) -> pa.Array:
        """Return the bit positions that each shingle hashes to."""
        words = TokenizedBlock(shingles, ALPHANUMERIC)
        word_hashes = words.hashes()
        hashes = np.zeros(len(shingles), np.uint64)
        for width in self.widths:
            starts, shingle_hashes = ngram_hashes(word_hashes, words.owners, width)
            hashes[words.owners[starts]] = shingle_hashes
        bit_positions = np.stack(
            [self._slot(hashes, probe) for probe in range(BLOOM_NUM_HASHES)], axis=1
        )
        return pa.array(list(bit_positions), pa.list_(pa.int64()))

    def passing(self, words: TokenizedBlock) -> Iterator[np.ndarray]:
        """For each width, yield the start and end indices of shingles that may be in the filter."""
        word_hashes = words.hashes()
        for width in self.widths:
            starts, hashes = ngram_hashes(word_hashes, words.owners, width)
            for probe in range(BLOOM_NUM_HASHES):
                bit_positions = self._slot(hashes, probe)
                hit_indices = np.flatnonzero(
                    self.bits[bit_positions >> 6] >> (bit_positions & 63) & 1
                )
                starts = starts[hit_indices]
                hashes = hashes[hit_indices]
            yield np.stack([starts, starts + width])

    def _slot(self, hashes: np.ndarray, probe: int) -> np.ndarray:
        mixed = hashes * (HASH_MULTIPLIER + np.uint64(2 * probe))
        return ((mixed >> 32) * (64 * len(self.bits)) >> 32).view(np.int64)


def _build_bloom_filter(shingles: DataFrame) -> _BloomFilter:
    count, widths = shingles.selectExpr(
        "count(*)", "sort_array(collect_set(width))"
    ).first()
    num_bits = min(max(count, 1) * BLOOM_BITS_PER_SHINGLE, MAX_SIEVE_BITS)
    bloom_filter = _BloomFilter(widths, np.zeros(num_bits // 64, np.int64))
    bitmasks = (
        shingles.select(
            map_texts(bloom_filter.slots, "array<bigint>", "shingle").alias("slots")
        )
        .selectExpr("explode(slots) AS slot")
        .groupBy(expr("slot div 64 AS place"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
        .toArrow()
    )
    bloom_filter.bits[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter


def _scan_shingle_hits(
    docs: DataFrame, bloom_filter: _BloomFilter, reach: int
) -> DataFrame:
    """Return each `doc` with `n_words` and its Bloom filter hits in the `sightings` column.

    A hit's context covers every passage of `reach` words that contains its shingle.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedBlock(pc.ascii_lower(texts), ALPHANUMERIC)
        hit_spans = np.hstack(
            [np.empty((2, 0), np.int64), *bloom_filter.passing(words)]
        )
        starts, ends = hit_spans[:, np.argsort(hit_spans[0])]
        doc_indices = words.owners[starts]
        doc_starts = words.bounds[doc_indices]
        doc_ends = words.bounds[doc_indices + 1]
        context_starts = np.clip(ends - reach, doc_starts, starts)
        context_ends = np.clip(starts + reach, ends, doc_ends)
        phrases = words.phrases(
            np.append(starts, context_starts), np.append(ends, context_ends)
        )
        phrases = pa.array(phrases, pa.string())
        hits = pa.StructArray.from_arrays(
            [
                phrases[: len(starts)],
                starts - doc_starts,
                phrases[len(starts) :],
                context_starts - doc_starts,
            ],
            ["shingle", "position", "context", "context_start"],
        )
        return pa.StructArray.from_arrays(
            [words.counts, build_list_array(hits, doc_indices, len(texts))],
            ["n_words", "sightings"],
        )

    scanned_docs = docs.select(doc_key(), "text").withColumn(
        "scan", map_texts(scan_batch, _SHINGLE_HITS_SCHEMA)
    )
    return scanned_docs.select("doc", "scan.*")
