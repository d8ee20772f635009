"""Test diffs decoded from fingerprints against exact paragraph set differences."""

import random
import re

import xxhash

from martkit.llm.fingerprints import (
    DEFAULT_SUBTABLE_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from tests.llm.texts import EDGE_CASE_ROWS, LONG_TEXT

TEXT_PAIR_SCHEMA = "old string, new string"


def hash_paragraphs(text):
    paragraphs = filter(None, re.split(r"\r?\n", text or ""))
    return {
        int.from_bytes(xxhash.xxh64_digest(p.encode(), 42), signed=True)
        for p in paragraphs
    }


def diff_paragraphs(old_text, new_text):
    old = hash_paragraphs(old_text)
    new = hash_paragraphs(new_text)
    return (
        sorted(old - new),
        sorted(new - old),
        len(old & new) / len(old | new) if old | new else 1,
    )


def make_numbered_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_decoding_recovers_all_differences_and_increases_width_only_when_needed(frame):
    rng = random.Random(4)
    texts = [
        make_numbered_paragraphs(rng.choices(range(90), k=rng.randint(0, 80)))
        for _ in range(200)
    ]
    pairs = [*zip(texts, texts[1:]), (None, ""), (None, "a"), ("a\r\n\r\nb\na", "b\na")]
    pairs += [
        (LONG_TEXT, f"new\n{LONG_TEXT}"),
        (LONG_TEXT, make_numbered_paragraphs(range(2_000))),
    ]
    rows = compare_versions(frame(pairs, TEXT_PAIR_SCHEMA), "old", "new").collect()
    changes = {(row.old, row.new): row.new_change for row in rows}
    assert all(changes[pair][:3] == diff_paragraphs(*pair) for pair in pairs)
    assert (
        changes[pairs[-2]].width
        == DEFAULT_SUBTABLE_WIDTH
        < 1_000
        < changes[pairs[-1]].width
    )
    for row in rows:
        assert (row.old_fingerprint == row.new_fingerprint) == (
            row.new_change.likeness == 1
        )
        assert len(row.old_fingerprint) < 2_200


def test_compares_stored_fingerprints_without_source_text(frame):
    base_text = make_numbered_paragraphs(range(500))
    pairs = [
        (base_text, make_numbered_paragraphs(range(3, 502))),
        (base_text, ""),
        ("", None),
    ]
    fingerprints_df = frame(pairs, TEXT_PAIR_SCHEMA).select(
        *(fingerprint(column).alias(column) for column in ("old", "new")),
        fingerprint("new", width=8).alias("narrow"),
    )
    rows = fingerprints_df.select(
        *(compare_fingerprints("old", column) for column in ("new", "narrow"))
    ).collect()
    assert [row[0] and row[0][:3] for row in rows] == [
        diff_paragraphs(*pairs[0]),
        None,
        ([], [], 1),
    ]
    assert [row[1] for row in rows] == [None] * 3


def test_handles_edge_case_rows_without_python_udfs(awkward_docs):
    result_df = compare_versions(awkward_docs, "text", "source")
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    rows = result_df.collect()
    assert sorted(EDGE_CASE_ROWS.index(row[:-3]) for row in rows) == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
    ]
    assert all(
        row.source_change[:3] == diff_paragraphs(row.text, row.source) for row in rows
    )


def test_handles_empty_input(frame):
    assert compare_versions(frame([], TEXT_PAIR_SCHEMA), "old", "new").isEmpty()
