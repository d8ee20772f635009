"""Test benchmark overlap detection against a brute-force reference implementation."""

import math
import random
import re
from fractions import Fraction

import pytest

from martkit.llm import decontamination, duckdb_sql, queries
from martkit.llm.decontamination import OverlapRule, benchmark_overlap, decontaminate
from tests.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.texts import (
    ASCII_LOWER,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    REPEATED_TEXT,
    generate_text,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWER))


def build_ngrams(words, size):
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    ]


def matches_window(passage, window, rule):
    if rule.min_containment == 1:
        return passage == window
    shingle_size = min(rule.shingle_words, len(window))
    window_shingles = set(build_ngrams(window, shingle_size))
    min_matches = math.ceil(Fraction(str(rule.min_containment)) * len(window_shingles))
    return (
        len(window_shingles & set(build_ngrams(passage, shingle_size))) >= min_matches
    )


def brute_force_contamination(documents, items, rule):
    windows = [
        (i, w)
        for i, text in items
        for w in build_ngrams(tokenize_words(text), rule.window_words)
    ]
    for doc_id, text in documents:
        words, hit_positions, matched_ids = tokenize_words(text), set(), set()
        passages = {
            size: build_ngrams(words, size) for size in {len(w) for _, w in windows}
        }
        for item_id, window in windows:
            for start, passage in enumerate(passages[len(window)]):
                if matches_window(passage, window, rule):
                    hit_positions.update(range(start, start + len(passage)))
                    matched_ids.add(item_id)
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("rule", [OverlapRule(7, 3), OverlapRule(9, 2, 0.8)])
def test_overlap_matches_brute_force_on_small_vocabulary(docs_of, frame, rule):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aAbc", k=rng.randint(0, 40))) for _ in range(80)]
    items = [
        (5 * i, "; ".join(rng.choices("aabc", k=i))) for i in (0, 2, 4, 7, 9, 12, 20)
    ]
    overlap_df = benchmark_overlap(
        docs_of(texts), frame(items, ITEM_SCHEMA), rule
    ).drop("spans")
    assert collect_sorted_rows(overlap_df) == sort_rows(
        brute_force_contamination(enumerate(texts), items, rule)
    )


def test_flags_five_percent_overlap_even_with_saturated_prefilter(
    docs_of, frame, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", 64)
    item_words = generate_text("item", 40).split()
    excerpt = " ".join(item_words[3:16])
    short_excerpt = " ".join(item_words[3:15])
    texts = [
        f"{generate_text(1, 247)} {excerpt}",
        f"{excerpt}! {generate_text(2, 248)}",
        short_excerpt,
    ]
    overlap_df = benchmark_overlap(
        docs_of(texts), frame([(7, " ".join(item_words))], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(overlap_df) == [
        (0, 260, 13, [{"start": 247, "end": 260}], ["7"], True),
        (1, 261, 13, [{"start": 0, "end": 13}], ["7"], False),
        (2, 12, 0, [], [], False),
    ]


def test_handles_edge_case_documents_and_items(awkward_docs, frame):
    items = [
        (1, None),
        (2, "?"),
        (3, REPEATED_TEXT),
        (3, REPEATED_TEXT),
        (None, generate_text("no id", 9)),
    ]
    overlap_df = benchmark_overlap(awkward_docs, frame(items, ITEM_SCHEMA)).drop(
        "spans"
    )
    assert collect_sorted_rows(overlap_df) == sort_rows(
        brute_force_contamination(EDGE_CASE_DOCUMENTS, items, OverlapRule())
    )
    clean_rows = [row for row in EDGE_CASE_ROWS if row[0] not in (5, None)]
    assert collect_sorted_rows(
        decontaminate(awkward_docs, frame(items, ITEM_SCHEMA))
    ) == sort_rows(clean_rows)


def test_handles_empty_corpus_or_benchmark(docs_of, frame):
    assert benchmark_overlap(docs_of([]), frame([(1, "a b")], ITEM_SCHEMA)).isEmpty()
    overlap_df = benchmark_overlap(docs_of(["a b"]), frame([], ITEM_SCHEMA))
    assert collect_sorted_rows(overlap_df) == [(0, 2, 0, [], [], False)]


def test_contamination_report_matches_reference_sql(spark, typical):
    report_df = queries.contamination_report(spark, typical)
    assert_matches_sql(report_df, duckdb_sql.CONTAMINATION_REPORT, typical)
