"""End-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from martkit.llm.tables import SCHEMAS
from martkit.scratch import scratch_table
from tests.llm.texts import generate_text, tokenize_on_whitespace

FOOTER = generate_text("footer", 60)
BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def corpus_of(frame, tmp_path):
    def write_corpus(**tables):
        for name, schema in SCHEMAS.items():
            frame(tables.get(name, []), schema).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return write_corpus


def test_applies_all_stages_and_preserves_clean_documents(spark, corpus_of):
    clean_texts = {i: generate_text(i, 60) for i in range(40)}
    low_quality_texts = {
        i: " | ".join(generate_text(i, 30).split()) for i in range(40, 70)
    }
    injected_texts = {
        100: f"{generate_text(100, 60)}\n{FOOTER}",
        101: f"{generate_text(101, 60)}\n{FOOTER}",
        102: clean_texts[3].replace(" ", "  "),
        103: f"{generate_text(103, 30)} {BENCHMARK_ITEM}",
        104: clean_texts[4],
    }
    texts = clean_texts | low_quality_texts | injected_texts
    corpus_dir = corpus_of(
        documents=[(i, text, "xx", "web", len(text)) for i, text in texts.items()],
        labels=[(i, int(i in clean_texts), 0) for i in range(10, 60)],
        benchmark=[("first", BENCHMARK_ITEM)],
    )
    mixed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id: row.text for row in mixed_rows} == clean_texts | {
        100: texts[100],
        101: generate_text(101, 60),
    }
    assert all(row.n_chars == len(row.text) and row.epoch == 1 for row in mixed_rows)


def test_all_stages_handle_edge_case_documents(spark, corpus_of, awkward_docs):
    corpus_dir = corpus_of()
    docs = awkward_docs
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch_table(stage(spark, docs, corpus_dir))
        assert docs.columns == corpus_pipeline.COLUMNS
        counts.append(docs.count())
        docs = docs.selectExpr("*", "1 AS doc", "2 AS removed_lines", "3 AS epoch")
    assert counts == [10, 10, 8, 8]
    mixed_rows = corpus_pipeline.mix(spark, docs, corpus_dir).collect()
    assert mixed_rows and all(tokenize_on_whitespace(row.text) for row in mixed_rows)


def test_empty_corpus_produces_empty_mix(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of()).isEmpty()
