"""Tests for lattice likelihood scoring, checked against brute-force enumeration of segmentations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martkit.llm import queries
from martkit.llm.lattice import Lattice, Pieces
from martkit.llm.likelihood import PieceModel, score_likelihood
from martkit.llm.tables import read_corpus
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS, tokenize_on_whitespace

PIECES = Pieces.of(
    {b" ": 3, b" a": 2, b"a": 4, b"b": 1, b"ab": 2, b"bab": 1, b"a b": 9, b"  ": 9}
)
PRIOR = dict(zip(PIECES.spellings, PIECES.prior))


def generate_segmentations(data):
    if not data:
        yield []
    for size in range(1, len(data) + 1):
        if data[:size] in PRIOR:
            yield from (
                [data[:size], *rest] for rest in generate_segmentations(data[size:])
            )


@settings(deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=6), max_size=4))
def test_forward_backward_matches_brute_force(words):
    likelihoods, expected_counts = [], Counter()
    for frequency, word in enumerate(words, start=1):
        paths = [
            (p, math.prod(map(PRIOR.get, p)))
            for p in generate_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            for piece in path:
                expected_counts[piece] += frequency * prob / likelihoods[-1]
    lattice = Lattice(pa.array(words, pa.string()), PIECES, np.log(PIECES.prior))
    assert lattice.log_likelihoods() == pytest.approx(np.log(likelihoods))
    counts = lattice.expected_counts(np.arange(1, len(words) + 1))
    assert counts == pytest.approx(
        [expected_counts[piece] for piece in PIECES.spellings]
    )


@pytest.mark.parametrize("frequent_words", [0, 300, 100_000])
def test_lookup_and_join_give_same_scores_for_edge_cases(awkward_docs, frequent_words):
    train_tokens = [
        tokenize_on_whitespace(row[1])
        for row in EDGE_CASE_ROWS
        if row[0] and row[0] != 6
    ]
    counts = Counter(word for words in train_tokens for word in [*words, None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    model = PieceModel.estimate(PIECES, np.zeros(len(PRIOR)), 0)
    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        tokens = [*tokenize_on_whitespace(text), None]
        num_in_vocab = sum(token in counts for token in tokens)
        baseline_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        word_score_sum = (
            model.score_words(pa.array(tokens[:-1], pa.string())).to_numpy().sum()
        )
        score = word_score_sum + model.log_end / math.log(10)
        expected.append(
            (doc_id, len(tokens), num_in_vocab, counts.total(), baseline_score, score)
        )
    actual_df = score_likelihood(
        awkward_docs, col("doc_id") != 6, PIECES, 0, frequent_words
    )
    assert collect_sorted_rows(actual_df) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_fitting_improves_held_out_likelihood(spark, typical):
    docs = read_corpus(spark, typical, "documents")
    is_held_out = queries.in_fold(0, 10)
    unfitted_df = score_likelihood(docs, ~is_held_out, iterations=0).filter(is_held_out)
    fitted_df = queries.likelihood_scores(spark, typical).filter("held_out")
    before, after = (
        df.agg(F.sum("score")).first()[0] for df in (unfitted_df, fitted_df)
    )
    assert before < 1.3 * after < 0


def test_held_out_text_does_not_leak_into_training(docs_of):
    def score_training_doc(held_out_text):
        scored_df = score_likelihood(
            docs_of(["ab bab", held_out_text]), col("doc_id") == 0, PIECES, 1
        )
        return tuple(scored_df.filter("doc_id = 0").first())

    assert score_training_doc("a a a") == pytest.approx(score_training_doc("bab b"))


def test_handles_empty_input_and_empty_training_set(docs_of):
    assert score_likelihood(docs_of([]), lit(True), PIECES).isEmpty()
    (row,) = score_likelihood(docs_of(["a"]), lit(False), PIECES).collect()
    assert row[:5] == (0, 2, 0, 0, 0.0) and -math.inf < row.score < 0
