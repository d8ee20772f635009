"""Group near-duplicate documents by SimHash fingerprint, using multi-index hashing.

Each fingerprint is split into segments. Two fingerprints within a small Hamming distance are even
closer in at least one segment, so probing a small Hamming ball around each segment finds every
candidate pair, which is then verified on the full distance (Norouzi, Punjani and Fleet, 2012).
Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.blocks import NOT_SPACE, TokenizedBlock, hash_values, map_texts
from martkit.llm.documents import doc_key, exclude_docs
from martkit.operators.components import connected_components
from martkit.operators.skew import lookup_join
from martkit.scratch import broadcast_if_small, checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# A segment should have about as many possible values as there are documents.
SEGMENTS, SEGMENT_BITS = 2, 32
# Buckets with more fingerprints than this are searched without an all-pairs comparison.
HOT_BUCKET_SIZE = 64
# Above this distance the Hamming balls are too large to enumerate.
DISTANCE_LIMIT = 6


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of `text` as a bigint: the bitwise majority of its shingle hashes.

    The text is split on whitespace and ASCII-lowercased. Repeated shingles count once per
    occurrence. A text with too few words forms a single shingle, and null or blank text hashes to 0.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        words = TokenizedBlock(pc.ascii_lower(texts), NOT_SPACE)
        ends = (
            np.arange(len(words.starts))
            + np.minimum(words.counts, shingle_words)[words.owners]
        )
        starts = np.flatnonzero(ends <= words.bounds[words.owners + 1])
        hashes = hash_values(words.phrases(starts, ends[starts]))
        return pa.array(_majority_bits(hashes, words.owners[starts], len(texts)))

    return map_texts(compute_simhash, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its group.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null and
    blank texts are treated like any others. Duplicate rows are preserved in the result, and
    `component_id` is null only if no member of the group has an id.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "doc.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first document of each group, unchanged and including its duplicate rows."""
    return exclude_docs(
        docs,
        _group_near_duplicates(docs, shingle_words, max_distance).filter(
            "doc != first"
        ),
    )


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Return the distinct pairs `a` < `b` of `fingerprint` values within `max_distance` bits."""
    if not 0 <= max_distance <= DISTANCE_LIMIT:
        raise ValueError(
            f"max_distance must be from 0 to {DISTANCE_LIMIT}, not {max_distance}"
        )
    # A pair that exceeded all of these radii would differ in more than `max_distance` bits.
    radii = [(max_distance - segment) // SEGMENTS for segment in range(SEGMENTS)]
    index = _segment_buckets(fingerprints, [min(radius, 0) for radius in radii])
    probes = _segment_buckets(fingerprints, radii)
    bucket_sizes = index.groupBy("bucket").count()
    hot_buckets = broadcast_if_small(
        bucket_sizes.filter(f"count > {hot_bucket_size}").select("bucket")
    )
    hot_probes = checkpoint(
        probes.join(hot_buckets, "bucket", "left_semi").select("fingerprint").distinct()
    )
    # Hot buckets use a meet-in-the-middle search on full fingerprints, so only true matches join.
    half_radius = max_distance // 2
    return (
        _join_on_bucket(probes, index.join(hot_buckets, "bucket", "left_anti"))
        .union(
            _join_on_bucket(
                _expand_hamming_ball(hot_probes, max_distance - half_radius),
                _expand_hamming_ball(hot_probes, half_radius),
            )
        )
        .filter(f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=num_texts * 256).reshape(
            num_texts, 256
        )
        @ byte_to_bits
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=num_texts)[:, None]
    )
    return np.packbits(majority, bitorder="little").view("<i8")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc` and `fingerprint`, and the `first` document of its group."""
    keyed_docs = docs.select(doc_key(), "text")
    hashed_docs = checkpoint(
        keyed_docs.select("doc", fingerprint(shingle_words).alias("fingerprint"))
    )
    fingerprints = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    edges = checkpoint(
        find_close_pairs(fingerprints, max_distance).toDF("upstream", "downstream")
    )
    nodes = edges.selectExpr("explode(array(upstream, downstream)) AS node").distinct()
    components = connected_components(nodes, edges).selectExpr(
        "node AS fingerprint", "component"
    )
    members = checkpoint(fingerprints.join(components, "fingerprint"))
    leaders = checkpoint(
        members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    member_leaders = lookup_join(members, leaders, ["component"], "inner").select(
        "fingerprint", "leader"
    )
    first_docs = fingerprints.join(member_leaders, "fingerprint", "left")
    first_docs = first_docs.selectExpr("fingerprint", "nvl(leader, first) AS first")
    return lookup_join(hashed_docs, first_docs, ["fingerprint"], "inner")


def _hamming_masks_sql(num_bits: int, radius: int) -> str:
    """Build a SQL array of the masks that flip at most `radius` of the lowest `num_bits` bits."""
    flips = (
        flip
        for size in range(radius + 1)
        for flip in combinations(range(num_bits), size)
    )
    masks = np.array([sum(1 << bit for bit in flip) for flip in flips], np.uint64)
    return f"CAST(array({', '.join(map(str, masks.view(np.int64)))}) AS array<bigint>)"


def _segment_buckets(fingerprints: DataFrame, radii: Sequence[int]) -> DataFrame:
    """Explode each `fingerprint` into one `bucket` per segment value within that segment's radius.

    Values greater than the fingerprint's own are skipped, since the other side finds those pairs.
    """
    bucket_exprs = []
    for segment, radius in enumerate(radii):
        value_sql = f"(shiftright(fingerprint, {segment * SEGMENT_BITS}) & {2**SEGMENT_BITS - 1}L)"
        masks_sql = f"filter({_hamming_masks_sql(SEGMENT_BITS, radius)}, mask -> ({value_sql} ^ mask) <= {value_sql})"
        bucket_exprs.append(
            f"transform({masks_sql}, mask -> ({value_sql} ^ mask) * {SEGMENTS} + {segment})"
        )
    return fingerprints.selectExpr(
        "fingerprint", f"explode(concat({', '.join(bucket_exprs)})) AS bucket"
    )


def _expand_hamming_ball(fingerprints: DataFrame, radius: int) -> DataFrame:
    masks = fingerprints.selectExpr(
        "fingerprint", f"explode({_hamming_masks_sql(64, radius)}) AS mask"
    )
    return masks.selectExpr("fingerprint", "fingerprint ^ mask AS bucket")


def _join_on_bucket(probes: DataFrame, index: DataFrame) -> DataFrame:
    candidates = index.selectExpr("bucket", "fingerprint AS b")
    return (
        probes.selectExpr("bucket", "fingerprint AS a")
        .join(candidates, "bucket")
        .select("a", "b")
    )
