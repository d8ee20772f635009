"""Tests for detecting, linking and redacting credential parts. All credentials here are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from martkit.llm import queries
from martkit.llm.credentials import find_secrets, redact_secrets
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS, LONG_TEXT

FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 3
FAKE_SECRET = "MadeUp0/" * 5
ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
STRONG_SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 12),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def collect_findings(docs_of, cases, **options):
    texts = list(cases)
    return {
        texts[doc_id]: [(f.kind, texts[doc_id][f.start : f.end]) for f in findings]
        for doc_id, findings in find_secrets(docs_of(texts), **options).collect()
    }


def test_weak_findings_require_complementary_part_within_distance_and_scope(docs_of):
    login_findings = [("account", "ann"), ("password", "fake1")]
    cases = {
        "pwd=fake1": [],
        "user=ann host=db.example.com": [],
        "pwd=fake1 passwd=fake2": [],
        FAKE_SECRET: [],
        "user=ann\npwd=fake1": login_findings,
        "user=ann\r\n\r\npwd=fake1": [],
        "user=ann\n[other]\npwd=fake1": [],
        f"user=ann{' ' * 196}pwd=fake1": login_findings,
        f"user=ann{' ' * 197}pwd=fake1": [],
        f"😀 {FAKE_SECRET} {FAKE_ACCESS_KEY}": [
            ("opaque", FAKE_SECRET),
            ("access", FAKE_ACCESS_KEY),
        ],
        "db://ann:fake1@db.example.com:5432/x": [
            *login_findings,
            ("endpoint", "db.example.com:5432/x"),
        ],
        f"{LONG_TEXT} user=ann pwd=fake1": login_findings,
    }
    assert collect_findings(docs_of, cases, reach=200) == cases
    assert collect_findings(docs_of, cases) == cases | {
        f"user=ann{' ' * 197}pwd=fake1": login_findings
    }


def test_links_parts_within_long_section_but_not_across_sections(docs_of):
    padding = "retries = 3\n" * 500
    template = f"[db]\nuser=%s\n{padding}pwd=%s\n{padding}host=%s\n[other]\npwd=fake2"
    text = template % ("ann", "fake1", "db.example.com")
    docs_df = docs_of([text])
    assert collect_sorted_rows(redact_secrets(docs_df, mark="#")) == [
        (0, template % ("#", "#", "#"))
    ]
    _, secret, _ = find_secrets(docs_df).first().findings
    assert (secret.identifier, secret.endpoint) == (
        text.index("ann"),
        text.index("db."),
    )


def test_links_secret_to_nearest_identifier_and_endpoint(docs_of):
    text = "user=ann and then user=bob pwd=fake1 host=db.example.com"
    (secret,) = (
        f
        for f in find_secrets(docs_of([text])).first().findings
        if f.kind == "password"
    )
    assert (secret.identifier, secret.endpoint) == (
        text.index("bob"),
        text.index("db."),
    )


def test_handles_document_with_many_findings(docs_of):
    assert (
        len(find_secrets(docs_of(["user=ann pwd=fake1 " * 20_000])).first().findings)
        == 40_000
    )


def test_strong_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        " = ",
        ':"',
        "AKIA",
        "X9" * 4,
        "0123abcd",
        *" é😀\n",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    pq.write_table(
        pa.table({"doc_id": range(400), "text": texts}), tmp_path / "documents.parquet"
    )
    expected = []
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                STRONG_SECRET_PATTERNS.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        digest = hashlib.sha256(
            ",".join(span[2] for span in spans).encode()
        ).hexdigest()
        expected.append(
            (doc_id, *(sum(s[1] == k for s in spans) for k in range(3)), digest)
        )
    assert all(any(row[col_index] for row in expected) for col_index in (1, 2, 3))
    report_df = queries.secret_report(spark, str(tmp_path))
    assert collect_sorted_rows(report_df.drop("spans")) == sort_rows(expected)


def test_reported_assignment_span_covers_name_and_value(spark, tmp_path):
    texts = [f"😀 Token = '{'0a' * 8}' user=ann", "user=token=made-up-value"]
    pq.write_table(
        pa.table({"doc_id": [0, 1], "text": texts}), tmp_path / "documents.parquet"
    )
    spans = [
        ("assign:2:27,hex:11:27", "account:34:37"),
        ("assign:5:24", "account:5:10"),
    ]
    report_df = queries.secret_report(spark, str(tmp_path))
    assert collect_sorted_rows(report_df.select("doc_id", "base_sha256", "spans")) == [
        (doc_id, hashlib.sha256(strong.encode()).hexdigest(), f"{strong},{weak}")
        for doc_id, (strong, weak) in enumerate(spans)
    ]


def test_redaction_merges_overlapping_findings(docs_of):
    docs_df = docs_of([f"é token = 'x{'0a' * 9}y' and {FAKE_ACCESS_KEY}", "pwd=fake1"])
    assert collect_sorted_rows(redact_secrets(docs_df, mark="#")) == [
        (0, "é token = '#' and #"),
        (1, "pwd=fake1"),
    ]


def test_handles_edge_case_documents_and_empty_input(awkward_docs, docs_of):
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    assert collect_sorted_rows(find_secrets(awkward_docs)) == sort_rows(expected)
    assert collect_sorted_rows(redact_secrets(awkward_docs)) == sort_rows(
        EDGE_CASE_ROWS
    )
    assert find_secrets(docs_of([])).isEmpty()
