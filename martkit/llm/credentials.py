"""Detect secrets in text, including those identifiable only from nearby matches.

A credential often has several parts: an identifier, a secret and an endpoint. Strong matches, such
as a long assigned token, are always reported. Weak matches, such as a short password or a host
name, are common in ordinary text and are reported only if a complementary part occurs in the same
scope. This interval join runs as a sorted sweep, so it never materializes pairs of matches.
"""

import re
from bisect import bisect
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    expr,
    get,
    least,
    lit,
    struct,
    when,
)

from martkit.llm.blocks import map_texts
from martkit.llm.documents import doc_key, unpack_row, join_findings

# A scope ends at a blank line, or at the section header of a configuration file.
SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)")

_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_MATCH_FIELDS = ("match_start", "start", "end", "shape", "scope")
_MATCHES_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: int' for name in _MATCH_FIELDS)}>>"
)
_MATCHES_ARROW_TYPE = pa.list_(pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int32())))


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule for one part of a credential.

    The value is the last capture group of `pattern`, or the whole match if it has no groups, and
    must pass the `fits` predicate.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    fits: Callable[[str], bool] = bool

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the leftmost non-overlapping matches whose value passes `fits`.

        Each result is a tuple of (match start, value start, value end).
        """
        for match in re.finditer(self.pattern, text, re.ASCII):
            if self.fits(match[match.re.groups]):
                yield match.start(), *match.span(match.re.groups)


def _looks_random(value: str) -> bool:
    return all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


# Listed in priority order: a weak match is ignored if it overlaps a match of an earlier pattern.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        fits=lambda value: len(value) >= 12,
    ),
    SecretPattern("access", "identifier", r"AKIA[A-Z0-9]{14,}", strong=True),
    SecretPattern("hex", "secret", r"[0-9a-f]{16,}", strong=True),
    SecretPattern("password", "secret", r"://[^\s/:@]*:([^\s/@]+)@"),
    SecretPattern("account", "identifier", r"://([^\s/:@]+):[^\s/@]+@"),
    SecretPattern(
        "endpoint", "endpoint", r"""://(?:[^\s/@]*@)?([\w-][^\s"'<>?,;()]*[\w/])"""
    ),
    SecretPattern(
        "password",
        "secret",
        rf"""(?i)(password|passwd|passphrase|pwd|secret|token|_key){_ASSIGNMENT_PATTERN}([^\s"',;&]{{4,}})""",
    ),
    SecretPattern(
        "account",
        "identifier",
        rf"(?i)(user|user_?name|user_?id|login|client_?id|account){_ASSIGNMENT_PATTERN}([\w.@+-]{{2,}})",
    ),
    SecretPattern(
        "endpoint",
        "endpoint",
        rf"(?i)(host|hostname|server|endpoint){_ASSIGNMENT_PATTERN}([\w-]+\.[\w.:-]*\w|localhost)",
    ),
    SecretPattern(
        "opaque", "secret", r"[A-Za-z0-9+/_-]{24,}={0,2}", fits=_looks_random
    ),
)


def find_secrets(docs: DataFrame, reach: int | None = None) -> DataFrame:
    """Return one row per document with its `doc_id` and `findings`.

    Findings are sorted by start offset, then by their order in `SECRET_PATTERNS`. Each has a
    `start` and an exclusive `end` in code points, a `kind` and a `strong` flag. A secret also has
    the start offsets of the nearest linked `identifier` and `endpoint`. A weak secret is reported
    only if linked to one of those; other weak matches must be linked to a secret. Links span a
    whole scope, unless `reach` sets the maximum number of characters between two matches.

    `start` is the offset of the value itself. `match_start` includes any prefix, such as `token=`.

    Null and empty texts have no findings, and duplicate rows produce a single result.
    """
    return _collect_findings(docs, reach).select("doc.doc_id", "findings")


def redact_secrets(
    docs: DataFrame, reach: int | None = None, mark: str = "[REDACTED]"
) -> DataFrame:
    """Return all rows of `docs`, replacing each finding or overlapping group with `mark`.

    Texts without findings, including nulls, are unchanged.
    """
    flagged_docs = _collect_findings(docs, reach).filter("size(findings) > 0")
    # With starts and ends sorted independently, pairing each end with the next start gives the
    # segments that no finding covers.
    bounds = flagged_docs.selectExpr(
        "doc", "findings.start AS starts", "sort_array(findings.end) AS ends"
    )
    clean_segments = expr(
        """zip_with(
            array_prepend(ends, 0), array_append(starts, length(row.text)),
            (start, end) -> if(start <= end, substr(row.text, start + 1, end - start), NULL))"""
    )
    redacted_text = coalesce(array_join(clean_segments, mark), "row.text")
    return unpack_row(join_findings(docs, bounds), text=redacted_text)


def _find_matches(texts: pa.Array) -> pa.Array:
    """Prefilter with Arrow's linear-time regex, then extract spans in Python for the few hits."""
    candidate_mask = np.column_stack(
        [pc.match_substring_regex(texts, p.pattern) for p in SECRET_PATTERNS]
    )
    matches = [
        (
            list(
                _iter_text_matches(text.as_py(), np.flatnonzero(pattern_mask).tolist())
            )
            if pattern_mask.any()
            else []
        )
        for text, pattern_mask in zip(texts, candidate_mask)
    ]
    return pa.array(matches, _MATCHES_ARROW_TYPE)


def _iter_text_matches(text: str, pattern_ids: list[int]) -> Iterator[tuple[int, ...]]:
    scope_ends = [match.end() for match in SCOPE_END.finditer(text)]
    covered = np.zeros(len(text), bool)
    for pattern_id in pattern_ids:
        for match_start, start, end in SECRET_PATTERNS[pattern_id].spans(text):
            if SECRET_PATTERNS[pattern_id].strong or not covered[start:end].any():
                covered[start:end] = True
                yield match_start, start, end, pattern_id, bisect(scope_ends, start)


def _collect_findings(docs: DataFrame, reach: int | None) -> DataFrame:
    pattern_cols = {
        name: get(
            lit([getattr(pattern, name) for pattern in SECRET_PATTERNS]), col("shape")
        )
        for name in ("kind", "role", "strong")
    }
    link_cols = {
        role: _nearest_match_start(role, reach)
        for role in ("identifier", "secret", "endpoint")
    }
    is_linked_sql = "if(role = 'secret', nvl(identifier, endpoint), secret) IS NOT NULL"
    finding_sql = """struct(
        start, end, kind, strong,
        if(role = 'secret', identifier, NULL) AS identifier,
        if(role = 'secret', endpoint, NULL) AS endpoint,
        match_start)"""
    reported_sql = f"""collect_list(struct(start, shape, {finding_sql} AS finding))
        FILTER (WHERE strong OR {is_linked_sql})"""
    return (
        docs.select(doc_key(), "text")
        .select("doc", map_texts(_find_matches, _MATCHES_SCHEMA).alias("parts"))
        .selectExpr("doc", "inline_outer(parts)")
        .distinct()
        .repartition("doc")
        .withColumns(pattern_cols)
        .withColumns(link_cols)
        .groupBy("doc")
        .agg(expr(f"sort_array({reported_sql}).finding AS findings"))
    )


def _nearest_match_start(role: str, reach: int | None) -> Column:
    """Return the start of the nearest `role` match in the same scope, within `reach` if given."""
    scope_window = Window.partitionBy("doc", "scope")
    role_span = when(col("role") == role, struct("end", "start"))
    prev_span = F.max(role_span).over(scope_window.orderBy("start"))
    next_start = F.min(role_span["start"]).over(scope_window.orderBy(desc("start")))
    neighbors = [
        (col("start") - prev_span["end"], prev_span["start"]),
        (next_start - col("end"), next_start),
    ]
    candidates = [
        when(pos.isNotNull(), struct(gap.alias("gap"), pos.alias("at")))
        for gap, pos in neighbors
    ]
    nearest = least(*candidates)
    return (
        nearest["at"] if reach is None else when(nearest["gap"] <= reach, nearest["at"])
    )
