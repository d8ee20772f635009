"""Classify text quality with supervised subword embeddings (fastText-style).

Word unigrams, word bigrams and character n-grams are hashed into an embedding table. A document is
represented by its mean embedding and classified by a softmax layer (Joulin, Grave, Bojanowski and
Mikolov, 2017). Training runs in a single task on a bounded sample; scoring reads each text in full
and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from martkit.llm.blocks import (
    NOT_SPACE,
    TokenizedBlock,
    block_slices,
    sizes_to_offsets,
    map_texts,
    ngram_hashes,
    sizes_to_parent_indices,
    readable,
)
from martkit.llm.documents import join_labels

MIN_SCORE = 0.7
BUCKET_BITS = 18
WORD_NGRAMS, CHARACTER_NGRAMS = (1, 2), (3, 4)
# Each word and character n-gram order has equal weight in a document's mean embedding.
NUM_FEATURE_FAMILIES = len(WORD_NGRAMS + CHARACTER_NGRAMS)
# Number of n-grams hashed per chunk, regardless of text length.
PORTION = 1 << 16
# Learning rate multiplier for the output layer. Each step updates that layer in full, but each
# embedding only in proportion to its feature weight, so the layer needs a lower rate.
DENSE_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at `max_examples` whole texts and `max_chars` total."""

    max_examples: int = 5_000
    max_chars: int = 16_000_000
    dimensions: int = 8
    steps: int = 20_000
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier with one embedding per hash bucket, plus softmax weights and bias."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1. A null or empty text is scored by the bias alone."""
        # Averaging and the output layer are both linear, so each bucket is projected only once.
        bucket_margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        bias = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = np.full(len(texts), bias)
            for text_indices, buckets, weights in _extract_features(texts):
                margins += weights * np.bincount(
                    text_indices, bucket_margins[buckets], len(texts)
                )
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return map_texts(predict_proba, "double", text)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the documents that `labels` (`doc_id`, `label`) marks as high (1) or low (0) quality.

    Sampling is hash-based, so the model is deterministic regardless of partitioning. Duplicate rows
    count as one example. If there are no usable labels, the model accepts every text.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, targets = [], []
        for batch in batches:
            for rows in block_slices(batch["text"]):
                examples += _iter_feature_bags(batch["text"][rows])
            targets += batch["label"].to_pylist()
        weights = vars(_fit_sgd(examples, targets, config))
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in weights.items()}
        )

    sample = _sample_training_data(join_labels(docs, labels), config)
    model_rows = sample.mapInArrow(
        train_partition, "embeddings binary, output binary, bias binary"
    ).collect()
    if not model_rows:
        return _fit_sgd([], [], config)
    embeddings, output, bias = (
        np.frombuffer(weights, np.float32) for weights in model_rows[0]
    )
    return QualityModel(
        embeddings.reshape(-1, config.dimensions), output.reshape(-1, 2), bias
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs` whose text scores at least `min_score`, unchanged."""
    return docs.filter(model.score() >= min_score)


def _sample_training_data(
    labelled_docs: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a bounded training sample in a single partition, sorted by its sampling hash."""
    sample_hash = xxhash64(lit(config.seed), "doc")
    doc_lengths = labelled_docs.select("doc", length(readable("text")).alias("chars"))
    sampled_keys = (
        doc_lengths.filter(col("chars") <= config.max_chars)
        .distinct()
        .orderBy(sample_hash)
        .limit(config.max_examples)
        .withColumn("total", F.sum("chars").over(Window.orderBy(sample_hash)))
        .filter(col("total") <= config.max_chars)
    )
    sample = labelled_docs.join(broadcast(sampled_keys.select("doc")), "doc")
    sample = sample.select(
        sample_hash.alias("lot"), readable("text").alias("text"), "label"
    )
    return sample.distinct().repartition(1).sortWithinPartitions("lot")


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of (text index per feature, hash bucket per feature, feature weight per text)."""
    words = TokenizedBlock(texts, NOT_SPACE)
    word_hashes = words.hashes()
    char_counts = pc.utf8_length(texts).to_numpy()
    code_points = np.frombuffer(words.data.decode().encode("utf-32-le"), "<u4")
    for n in WORD_NGRAMS:
        yield from _iter_ngram_features(word_hashes, words.counts, n)
    for n in CHARACTER_NGRAMS:
        yield from _iter_ngram_features(code_points, char_counts, n)


def _iter_ngram_features(
    symbols: np.ndarray, lengths: np.ndarray, n: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    offsets = sizes_to_offsets(lengths)
    weights = 1 / (NUM_FEATURE_FAMILIES * np.maximum(lengths - n + 1, 1))
    for chunk_start in range(0, len(symbols), PORTION):
        chunk = symbols[chunk_start : chunk_start + PORTION + n - 1]
        text_indices = sizes_to_parent_indices(
            np.diff(offsets.clip(chunk_start, chunk_start + len(chunk)))
        )
        starts, hashes = ngram_hashes(chunk, text_indices, n)
        if n == 2:
            # Map all repeated-word bigrams to one feature, so it generalises to unseen words.
            hashes[chunk[starts] == chunk[starts + 1]] = 0
        yield text_indices[starts], (hashes >> (64 - BUCKET_BITS)).view(
            np.int64
        ), weights


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their weights in its mean embedding."""
    keys = [np.empty(0, np.int64)]
    weights = [np.empty(0)]
    for text_indices, buckets, text_weights in _extract_features(texts):
        chunk_keys, counts = np.unique(
            text_indices << BUCKET_BITS | buckets, return_counts=True
        )
        keys.append(chunk_keys)
        weights.append(counts * text_weights[chunk_keys >> BUCKET_BITS])
    keys, indices = np.unique(np.concatenate(keys), return_inverse=True)
    weights = np.bincount(indices, np.concatenate(weights)).astype(np.float32)
    buckets = (keys % 2**BUCKET_BITS).astype(np.int32)
    for start, end in pairwise(
        np.searchsorted(keys >> BUCKET_BITS, np.arange(len(texts) + 1))
    ):
        yield buckets[start:end], weights[start:end]


def _fit_sgd(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    config: TrainingConfig,
) -> QualityModel:
    """Minimise cross-entropy loss by SGD, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**BUCKET_BITS, config.dimensions), np.float32)
    output = rng.normal(size=(config.dimensions, 2)).astype(np.float32)
    if not examples:
        return QualityModel(embeddings, output, np.array([0, np.inf], np.float32))
    bias = np.zeros(2, np.float32)
    order = np.resize(rng.permutation(len(examples)), config.steps)
    for step, example_index in enumerate(order):
        buckets, weights = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = weights @ vectors
        logits = mean_embedding @ output + bias
        grad = np.exp(logits - np.logaddexp(*logits))
        grad[labels[example_index]] -= 1
        grad *= config.learning_rate * (1 - step / config.steps)
        embeddings[buckets] = vectors - np.outer(weights, output @ grad)
        output -= DENSE_LEARNING_RATE * np.outer(mean_embedding, grad)
        bias -= DENSE_LEARNING_RATE * grad
    return QualityModel(embeddings, output, bias)
