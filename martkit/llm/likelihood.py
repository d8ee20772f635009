"""Score documents by their marginal probability under a unigram model of subword pieces.

The pieces come from a fixed, existing vocabulary. Their probabilities are initialised from its
scores and fitted to the training words by expectation maximisation (Kudo, 2018). No piece spans
whitespace, so a document's lattice is a chain of word lattices, and each distinct word in the
corpus is scored only once.

The most frequent words are looked up map-side and the rest through a join. The join therefore
handles a small fraction of the tokens and has no hot keys, and the vocabulary can be any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    log10,
    log2,
    octet_length,
)

from martkit.llm.blocks import (
    NOT_SPACE,
    TokenizedBlock,
    block_slices,
    build_list_array,
    map_texts,
    readable,
    sum_counts_by_key,
)
from martkit.llm.documents import doc_key
from martkit.llm.lattice import Lattice, Pieces, read_pieces
from martkit.llm.vocabularies import vocabulary_path
from martkit.scratch import scratch_table

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# Additive smoothing constant for the baseline word model.
SMOOTHING = 0.1
# Strength of the prior (the vocabulary's own scores), as a number of pseudo-observations.
PRIOR_PIECES = 1_000
# Limits for the map-side lookup table: number of words, and bytes per word.
FREQUENT_WORDS, FREQUENT_WORD_BYTES = 200_000, 64
# A lattice uses about 100x the memory of its input words.
LATTICE_BLOCK_BYTES = 1 << 18

_SUM_COLUMNS = ("n_known", "base_score", "score")
_PARTIAL_SUMS_SCHEMA = """struct<
    n_words: bigint, n_known: double, base_score: double, score: double, rare: array<string>>"""


@dataclass(frozen=True)
class PieceModel:
    """Unigram model with natural-log probabilities for `pieces` and the end-of-document token."""

    pieces: Pieces
    log_probabilities: np.ndarray
    log_end: float

    @classmethod
    def estimate(
        cls, pieces: Pieces, counts: np.ndarray, documents: int
    ) -> "PieceModel":
        """Estimate a model from piece counts, using the vocabulary's scores as a prior."""
        weights = np.append(counts + PRIOR_PIECES * pieces.prior, documents + 1)
        log_probs = np.log(weights / weights.sum())
        return cls(pieces, log_probs[:-1], float(log_probs[-1]))

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Yield consecutive slices of `words`, each with its lattice."""
        for rows in block_slices(words, LATTICE_BLOCK_BYTES):
            yield rows, Lattice(words[rows], self.pieces, self.log_probabilities)

    def score_words(self, words: pa.Array) -> pa.Array:
        """Return each word's log10 probability, marginalised over all its segmentations."""
        log_likelihoods = [
            lattice.log_likelihoods() for _, lattice in self.lattices(words)
        ]
        return pa.array(np.concatenate(log_likelihoods) / np.log(10))


def score_likelihood(
    docs: DataFrame,
    is_training: Column,
    pieces: Pieces | None = None,
    iterations: int = 2,
    max_frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Train on the rows where `is_training` is true, then score every document.

    Tokens are the whitespace-delimited words, with A-Z lowercased, plus one end-of-document token.
    The result has `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `score` (log10 probability of the text) and `base_score` (the same under a baseline of smoothed
    word counts). With zero `iterations` or no training data, the vocabulary's scores are used as is.

    A null or blank text has only the end token. Duplicate rows each count in training, but produce
    a single output row.
    """
    pieces = pieces or read_pieces(vocabulary_path(DEFAULT_VOCABULARY))
    is_training = coalesce(is_training, lit(False))
    word_counts = scratch_table(count_words(docs, is_training))
    n_docs = docs.where(is_training).count()
    model = fit_pieces(word_counts, n_docs, pieces, iterations)

    n_words, vocab_size = word_counts.selectExpr(
        "nvl(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    normalizer = n_words + n_docs + SMOOTHING * (vocab_size + (n_docs > 0) + 1)
    word_scores = word_counts.select(
        "word",
        "count",
        expr("double(trained > 0) AS n_known"),
        log10((col("trained") + SMOOTHING) / normalizer).alias("base_score"),
        map_texts(model.score_words, "double", "word").alias("score"),
    )
    return _sum_by_document(
        docs, scratch_table(word_scores), max_frequent_words
    ).select(
        "doc.doc_id",
        (col("n_words") + 1).alias("n_tokens"),
        (F.round("n_known").cast("bigint") + int(n_docs > 0)).alias("n_known"),
        lit(n_words + n_docs).cast("bigint").alias("train_tokens"),
        (col("base_score") + float(np.log10((n_docs + SMOOTHING) / normalizer))).alias(
            "base_score"
        ),
        (col("score") + float(model.log_end / np.log(10))).alias("score"),
    )


def count_words(docs: DataFrame, is_training: Column) -> DataFrame:
    """Count each distinct `word` across all rows (`count`) and training rows (`trained`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_counts = []
            for rows in block_slices(batch["text"]):
                words = TokenizedBlock(pc.ascii_lower(batch["text"][rows]), NOT_SPACE)
                distinct, indices = words.distinct()
                train_mask = batch["is_training"][rows].to_numpy(zero_copy_only=False)[
                    words.owners
                ]
                train_counts = np.bincount(indices[train_mask], minlength=len(distinct))
                columns = {
                    "word": distinct,
                    "count": np.bincount(indices),
                    "trained": train_counts,
                }
                block_counts.append(pa.table(columns))
            yield from sum_counts_by_key(block_counts)

    return (
        docs.select(readable("text").alias("text"), is_training.alias("is_training"))
        .mapInArrow(count_partition, "word string, count bigint, trained bigint")
        .groupBy("word")
        .agg(expr("sum(count) AS count"), expr("sum(trained) AS trained"))
    )


def fit_pieces(
    word_counts: DataFrame, documents: int, pieces: Pieces, iterations: int
) -> PieceModel:
    """Fit piece probabilities by EM to the output of `count_words`.

    `documents` is the number of training documents.
    """
    model = PieceModel.estimate(pieces, np.zeros(len(pieces.prior)), documents=0)
    for _ in range(iterations):
        model = PieceModel.estimate(
            pieces, _expected_counts(word_counts, model), documents
        )
    return model


def _expected_counts(word_counts: DataFrame, model: PieceModel) -> np.ndarray:
    n_pieces = len(model.log_probabilities)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_pieces)
        for batch in batches:
            for rows, lattice in model.lattices(batch["word"]):
                counts += lattice.expected_counts(batch["trained"][rows].to_numpy())
        piece_ids = np.flatnonzero(counts)
        yield pa.record_batch({"piece": piece_ids, "uses": counts[piece_ids]})

    train_words = word_counts.where("trained > 0").select("word", "trained")
    by_piece = train_words.mapInArrow(
        count_partition, "piece bigint, uses double"
    ).groupBy("piece")
    totals = by_piece.agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(totals["piece"].to_numpy(), totals["uses"].to_numpy(), n_pieces)


def _sum_by_document(
    docs: DataFrame, word_scores: DataFrame, max_frequent_words: int
) -> DataFrame:
    """Return each `doc` with `n_words` and the `_SUM_COLUMNS` summed over its words."""
    short_words = word_scores.where(octet_length("word") <= FREQUENT_WORD_BYTES)
    lookup = short_words.where(
        col("count") > _find_count_threshold(short_words, max_frequent_words)
    ).toArrow()
    lookup_words = lookup["word"].combine_chunks()
    values = [np.append(lookup[name].to_numpy(), 0.0) for name in _SUM_COLUMNS]
    lookup_index = pd.Index(lookup_words.to_numpy(zero_copy_only=False), dtype=object)

    def sum_frequent_words(texts: pa.Array) -> pa.Array:
        words = TokenizedBlock(pc.ascii_lower(texts), NOT_SPACE)
        distinct, indices = words.distinct()
        lookup_keys = pd.Index(distinct.to_numpy(zero_copy_only=False), dtype=object)
        positions = lookup_index.get_indexer(lookup_keys)[indices]
        sums = [
            np.bincount(words.owners, v[positions], len(texts)).astype(float)
            for v in values
        ]
        rare_words = build_list_array(
            distinct.take(indices[positions < 0]),
            words.owners[positions < 0],
            len(texts),
        )
        return pa.StructArray.from_arrays(
            [words.counts, *sums, rare_words], ["n_words", *_SUM_COLUMNS, "rare"]
        )

    keyed_docs = docs.select(doc_key(), "text")
    partial_sums = keyed_docs.withColumn(
        "sums", map_texts(sum_frequent_words, _PARTIAL_SUMS_SCHEMA)
    )
    partial_sums = scratch_table(partial_sums.select("doc", "sums.*"))
    rare_scores = partial_sums.selectExpr("doc", "explode(rare) AS word").join(
        word_scores, "word"
    )
    terms = partial_sums.drop("rare").unionByName(
        rare_scores.select("doc", *_SUM_COLUMNS), allowMissingColumns=True
    )
    # Duplicate rows of a document contribute identical terms, so divide by the number of rows.
    means = [(F.sum(name) / count("n_words")).alias(name) for name in _SUM_COLUMNS]
    return terms.groupBy("doc").agg(F.max("n_words").alias("n_words"), *means)


def _find_count_threshold(words: DataFrame, limit: int) -> int:
    """Find a `count` threshold that at most `limit` words exceed, using a log-scale histogram."""
    bins = (
        words.groupBy(ceil(8 * log2("count"))).agg(F.max("count"), count("*")).collect()
    )
    for _, max_count, bin_size in sorted(bins, reverse=True):
        limit -= bin_size
        if limit < 0:
            return max_count
    return 0
