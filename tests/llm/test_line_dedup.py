"""Tests for the suffix array and line deduplication, checked against brute-force suffix comparison."""

import random
from os.path import commonprefix

import pytest

from martkit.llm import suffix_array
from martkit.llm.line_dedup import drop_repeated_lines, find_repeated_runs
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, generate_text


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(3)
    samples = [rng.choices([0, 0, 1, 2], k=rng.randint(1, 25)) for _ in range(30)]
    return list(
        enumerate(
            [*samples, [0] * 21, [1, 2] * 9, samples[0], samples[1] + samples[2], []]
        )
    )


def list_suffixes(sequences):
    return [
        (symbols[i:], seq_id, i)
        for seq_id, symbols in sequences
        for i in range(len(symbols))
    ]


def brute_force_line_dedup(texts, min_chars=1):
    seen = []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            run = max(
                (commonprefix([lines[start:], suffix]) for suffix in seen),
                key=len,
                default=[],
            )
            if sum(len(line) for line in run if line.strip()) >= min_chars:
                removed_indices.update(range(start, start + len(run)))
            seen.append(lines[start:])
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        yield doc_id, "\n".join(remaining_lines), len(removed_indices)


def test_suffix_array_order_and_lcp_match_brute_force(frame, sequences):
    sequences_df = frame(sequences, "sequence bigint, symbols array<bigint>")
    suffix_array_df = suffix_array.build_suffix_array(
        suffix_array.rank_suffixes(sequences_df)
    )
    first_positions = {
        tuple(symbols): position
        for symbols, *position in reversed(list_suffixes(sequences))
    }
    sorted_suffixes = sorted(first_positions)
    expected = [
        (index, *first_positions[suffix], len(commonprefix([previous, suffix])))
        for index, (previous, suffix) in enumerate(
            zip([(), *sorted_suffixes], sorted_suffixes), start=1
        )
    ]
    actual_df = suffix_array.add_lcp(suffix_array_df, sequences_df).drop("ranks")
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_finds_longest_earlier_matches_across_block_boundaries(frame, sequences):
    suffixes = list_suffixes(sequences)
    expected = [
        (
            seq_id,
            offset,
            max([0, *(len(commonprefix([symbols, s[0]])) for s in suffixes[:i])]),
        )
        for i, (symbols, seq_id, offset) in enumerate(suffixes)
    ]
    sequences_df = frame(sequences, "sequence bigint, symbols array<bigint>")
    actual_df = suffix_array.longest_earlier_matches(sequences_df, sweep_block=4)
    assert collect_sorted_rows(actual_df) == sort_rows(
        row for row in expected if row[2]
    )


@pytest.mark.parametrize("options", [{}, {"min_chars": 8}])
def test_line_dedup_matches_brute_force(docs_of, options):
    rng = random.Random(5)
    common_lines = ["", "a", "bb", "ccc\r", "é" * 4, "long line"]

    def generate_line():
        return rng.choice(common_lines) if rng.random() < 0.85 else str(rng.random())

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 14))) for _ in range(50)
    ]
    texts += [texts[3], texts[4] + "\n" + texts[5], "bb\n" * 12]
    actual_df = drop_repeated_lines(docs_of(texts).repartition(5), **options)
    assert collect_sorted_rows(actual_df) == sort_rows(
        brute_force_line_dedup(texts, **options)
    )


def test_reports_short_runs_unless_min_chars_is_set(docs_of):
    menu = "Home\nProducts and services\nAbout this company\nContact us"
    texts = {
        9: f"{generate_text(1, 9)}\n{menu}\nThe end",
        2: f"{menu}\n{generate_text(2, 9)}",
        5: "Home\nThe end",
    }
    expected = [(5, 0, 1), (9, 1, 5), (9, 5, 6)]
    assert collect_sorted_rows(find_repeated_runs(docs_of(texts))) == sort_rows(
        expected
    )
    assert collect_sorted_rows(find_repeated_runs(docs_of(texts), min_chars=50)) == [
        (9, 1, 5)
    ]


def test_removes_short_duplicates_but_blank_lines_only_within_duplicate_runs(docs_of):
    blank_lines = "\n\n \t\r\n　\n"
    texts = [
        f"a{blank_lines}b\nShare\n\n}}",
        f"c{blank_lines}d\nShare",
        "e\nShare\n\n}\nf\nf",
    ]
    expected = [(0, texts[0], 0), (1, f"c{blank_lines}d", 1), (2, "e\nf", 4)]
    assert collect_sorted_rows(drop_repeated_lines(docs_of(texts))) == sort_rows(
        expected
    )


def test_edge_case_documents_without_repeated_lines_are_unchanged(awkward_docs):
    actual_df = drop_repeated_lines(awkward_docs)
    assert collect_sorted_rows(actual_df) == sort_rows(
        (*row, 0) for row in EDGE_CASE_ROWS
    )


def test_handles_empty_input(docs_of):
    assert drop_repeated_lines(docs_of([])).isEmpty()
