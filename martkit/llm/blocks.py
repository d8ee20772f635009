"""Vectorized text processing within a task, using arrays instead of Python objects.

Texts are processed in blocks of about 1 MB. Longer texts are never split, so a task's memory usage
scales with its longest text rather than with its partition size.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

BLOCK_BYTES = 1 << 20
# With this seed, hashes match Spark's `xxhash64` of the same text.
HASH_SEED = 42
# Fibonacci hashing constant (2**64 / golden ratio). Multiplying by it mixes into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table that flags the byte values matching `pattern`."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
ALPHANUMERIC = build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")


def readable(text: Column | str) -> Column:
    """Sanitize `text` for Python UDFs: replace invalid UTF-8 and convert null to empty."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply `func` to a text column block by block. It must return one value per text."""

    @arrow_udf(result_type)
    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[block]) for block in block_slices(texts)])

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    return map_blocks.asNondeterministic()(readable(text))


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of `texts` of about `block_bytes` each."""
    block_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // block_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    buffer = pa.concat_arrays([texts]).buffers()[2]
    return (buffer[: offsets[-1]].to_pybytes() if offsets[-1] else b""), offsets


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def build_list_array(
    values: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group `values` into `num_lists` lists by `parent_indices`, which must be ascending."""
    offsets = sizes_to_offsets(np.bincount(parent_indices, minlength=num_lists))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sum_counts_by_key(count_tables: list[pa.Table]) -> list[pa.RecordBatch]:
    """Pre-aggregate count tables by their first column to reduce the rows a task emits."""
    key_col, *value_cols = count_tables[0].column_names
    grouped = pa.concat_tables(count_tables).group_by(key_col, use_threads=False)
    sums = grouped.aggregate([(name, "sum") for name in value_cols])
    return sums.rename_columns(
        {f"{name}_sum": name for name in value_cols}
    ).to_batches()


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64
    )


def ngram_hashes(
    tokens: np.ndarray, parent_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram whose tokens share a parent index."""
    num_windows = max(len(tokens) - n + 1, 0)
    hashes = np.full(num_windows, n, np.uint64)
    for offset in range(n):
        hashes += tokens[offset : offset + num_windows]
        hashes *= HASH_MULTIPLIER
    starts = np.flatnonzero(parent_indices[:num_windows] == parent_indices[n - 1 :])
    return starts, hashes[starts]


class TokenizedBlock:
    """A block of texts tokenized into words, the maximal runs of bytes flagged in `word_mask`.

    Words are indexed across the whole block, and `starts` holds their byte offsets in `data`.
    Text `t` has `counts[t]` words, from index `bounds[t]` up to but excluding `bounds[t + 1]`.
    `owners` maps each word to the index of its text.
    """

    def __init__(self, texts: pa.Array, word_mask: bytes) -> None:
        self.data, text_offsets = to_utf8_buffer(texts)
        self._inside = np.frombuffer(self.data.translate(word_mask), bool)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self._sizes = (
            np.flatnonzero(self._inside & ~continues_word[1:]) + 1 - self.starts
        )
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)
        self.owners = sizes_to_parent_indices(self.counts)

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self._sizes)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(self.starts), buffers)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return the hash of every word."""
        vocabulary, indices = self.distinct()
        return hash_values(vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False))[
            indices
        ]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words of each range joined by single spaces. Ranges must be non-empty."""
        all_words = pa.LargeListArray.from_arrays([0, len(self.starts)], self.strings())
        joined, _ = to_utf8_buffer(
            pc.binary_join(all_words, pa.scalar(" ", pa.large_string()))
        )
        offsets = sizes_to_offsets(self._sizes + 1)
        slices = map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist())
        return map(joined.__getitem__, slices)
