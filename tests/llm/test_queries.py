"""End-to-end query tests on a realistic corpus, checked against pure Python reference results."""

import math
import zlib
from collections import Counter

import pytest

from martkit.llm import queries
from martkit.llm.tables import read_corpus
from tests.llm.texts import tokenize_on_whitespace


@pytest.fixture(scope="module")
def docs(spark, typical):
    return sorted(read_corpus(spark, typical, "documents").collect())


def test_baseline_uses_word_counts_from_training_folds(spark, typical, docs):
    tokens_by_doc = {
        doc.doc_id: [*tokenize_on_whitespace(doc.text), None] for doc in docs
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(b"%d" % doc_id) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    rows = sorted(queries.likelihood_scores(spark, typical).collect())
    for row, (doc_id, tokens) in zip(rows, tokens_by_doc.items(), strict=True):
        num_in_vocab = sum(token in counts for token in tokens)
        baseline_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert row[:6] == (
            doc_id,
            doc_id in held_out_ids,
            len(tokens),
            num_in_vocab,
            total,
            pytest.approx(baseline_score),
        )


def test_each_source_is_within_one_document_of_target(spark, typical, docs):
    plan = sorted(queries.mix_plan(spark, typical).collect())
    assert [row[:2] for row in plan] == [
        (doc.doc_id, len(tokenize_on_whitespace(doc.text))) for doc in docs
    ]
    assert all(row.taken <= 3 * row.size for row in plan)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert target - sum(row.taken for row in source_rows) < max(
            row.size for row in source_rows
        )


def test_line_dedup_keeps_first_occurrences_and_only_blank_duplicates(
    spark, typical, docs
):
    def explode_lines(rows):
        return [
            (row.doc_id, line)
            for row in rows
            for line in (row.text or "").split("\n")
            if line
        ]

    def get_first_doc_id_by_line(lines):
        return {line: doc_id for doc_id, line in reversed(lines)}

    deduplicated_lines = explode_lines(
        sorted(queries.deduplicated_texts(spark, typical).collect())
    )
    assert get_first_doc_id_by_line(deduplicated_lines) == get_first_doc_id_by_line(
        explode_lines(docs)
    )
    assert (
        max(Counter(line for _, line in deduplicated_lines if line.strip()).values())
        == 1
    )
    assert len(deduplicated_lines) < len(explode_lines(docs))
