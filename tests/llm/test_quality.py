"""Tests for the quality classifier, evaluated on held-out documents."""

import numpy as np
from pyspark.sql.functions import expr

from martkit.llm import quality, queries
from martkit.llm.quality import TrainingConfig, filter_by_quality, train_quality_model
from martkit.llm.tables import read_corpus
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, generate_text

LABEL_SCHEMA = "doc_id bigint, label int"
SHORT_TRAINING = TrainingConfig(steps=2_000)


def make_repetitive_text(seed):
    return " ".join(word for word in generate_text(seed, 10).split() for _ in range(4))


def test_held_out_recall_meets_threshold(spark, typical):
    scores_df = queries.quality_scores(spark, typical).filter("held_out")
    labeled_df = scores_df.join(read_corpus(spark, typical, "labels"), "doc_id")
    recalls = (
        labeled_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)


def test_training_labels_exclude_held_out_fold(spark, typical):
    train_labels_df = queries.training_labels(spark, typical, "quality")
    folds_df = train_labels_df.selectExpr("crc32(string(doc_id)) % 4").distinct()
    assert collect_sorted_rows(folds_df) == [(0,), (1,), (3,)]


def test_training_on_capped_sample_is_independent_of_partitioning(docs_of, frame):
    docs = docs_of(
        [generate_text(i, 40) if i % 2 else make_repetitive_text(i) for i in range(200)]
    )
    labels_df = frame([(i, i % 2) for i in range(200)], LABEL_SCHEMA)
    config = TrainingConfig(max_examples=80, max_chars=12_000, steps=2_000)
    model = train_quality_model(docs, labels_df, config)
    repartitioned_model = train_quality_model(docs.repartition(5), labels_df, config)
    assert np.array_equal(model.embeddings, repartitioned_model.embeddings)
    unseen_df = docs_of(
        [
            make_repetitive_text("new"),
            generate_text("new", 40),
            f"{generate_text(7, 9)} {make_repetitive_text('end') * 9}",
        ]
    )
    assert collect_sorted_rows(
        filter_by_quality(unseen_df, model).select("doc_id")
    ) == [(1,)]


def test_score_is_independent_of_chunk_boundaries(docs_of, monkeypatch):
    embeddings = np.random.default_rng(0).normal(size=(2**quality.BUCKET_BITS, 2))
    model = quality.QualityModel(embeddings, np.eye(2), np.zeros(2))
    docs = docs_of([generate_text(1, 30), "", "é", make_repetitive_text(2)]).coalesce(1)
    unchunked_scores = [score for (score,) in docs.select(model.score()).collect()]
    monkeypatch.setattr(quality, "PORTION", 7)
    assert np.allclose(
        [score for (score,) in docs.select(model.score()).collect()], unchunked_scores
    )


def test_handles_edge_case_documents_and_labels(awkward_docs, frame):
    labels = [
        (1, 0),
        (2, 0),
        (5, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (4, None),
        (None, 1),
        (3, 7),
    ]
    model = train_quality_model(
        awkward_docs, frame(labels, LABEL_SCHEMA), SHORT_TRAINING
    )
    scores = awkward_docs.select("doc_id", model.score()).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] < 0.1 < 0.9 < dict(scores)[5]


def test_filter_keeps_all_documents_without_training_labels(
    awkward_docs, docs_of, frame
):
    model = train_quality_model(awkward_docs, frame([], LABEL_SCHEMA))
    assert collect_sorted_rows(filter_by_quality(awkward_docs, model)) == sort_rows(
        EDGE_CASE_ROWS
    )
    empty_df = docs_of([])
    assert filter_by_quality(
        empty_df, train_quality_model(empty_df, frame([(1, 1)], LABEL_SCHEMA))
    ).isEmpty()
