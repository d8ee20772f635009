"""Remove runs of lines that already occurred in the same document or an earlier one.

Lines are mapped to ids, and a suffix array over the id sequences finds every maximal run with an
earlier occurrence. Two lossless optimisations keep the array small: sequences are split at lines
that occur only once, and only the first of any identical sequences is searched.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from martkit.llm.documents import doc_key, unpack_row, join_findings
from martkit.llm.suffix_array import longest_earlier_matches
from martkit.operators.skew import lookup_join
from martkit.scratch import checkpoint, scratch_table


def find_repeated_runs(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return the `doc_id`, `start` and `end` of each maximal run of lines that occurred earlier.

    Lines are split on line feeds, compared exactly and numbered from 0; `end` is exclusive. A run
    must have at least `min_chars` characters in non-blank lines, so the default skips only
    whitespace-only runs, which are just formatting. Runs may overlap each other and their earlier
    occurrences. Duplicate rows are treated as one document and do not match each other.
    """
    return _compute_runs(docs, min_chars).select("doc.doc_id", "start", "end")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Remove the runs found by `find_repeated_runs` from each row and add a `removed_lines` count.

    All rows are returned, and the first occurrence of every line is kept. A fully duplicated
    document becomes empty. Texts with no repeated runs, including nulls, are unchanged.
    """
    runs = _compute_runs(docs, min_chars).groupBy("doc")
    runs = runs.agg(expr("sort_array(collect_list(struct(start, end))) AS runs"))
    kept_lines_sql = """flatten(zip_with(
        array_prepend(runs.end, 0), array_append(runs.start, size(lines)),
        (start, end) -> slice(lines, start + 1, greatest(end - start, 0))))"""
    deduplicated = (
        join_findings(docs, runs)
        .selectExpr("*", r"if(runs IS NULL, NULL, split(row.text, '\n')) AS lines")
        .selectExpr("row", "array_size(lines) AS before", f"{kept_lines_sql} AS kept")
    )
    return unpack_row(
        deduplicated,
        text=expr(r"nvl(array_join(kept, '\n'), row.text)"),
        removed_lines=expr("bigint(nvl(before - array_size(kept), 0))"),
    )


def _compute_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    segments = _group_consecutive_lines(_find_repeated_lines(docs))
    segments = checkpoint(segments.filter(f"{_array_sum_sql('chars')} >= {min_chars}"))
    first_occurrences = segments.groupBy("digest").agg(
        expr("min(struct(struct(doc, start) AS first, symbols, chars)) AS stretch")
    )
    ordered = first_occurrences.select("digest", "stretch.*").orderBy("first")
    sequences = checkpoint(
        ordered.withColumn("sequence", monotonically_increasing_id())
    )
    spans = segments.selectExpr(
        "digest", "doc", "start", "start + size(symbols) AS end"
    )
    full_matches = (
        lookup_join(spans, sequences.select("digest", "first"), ["digest"], "inner")
        .filter("struct(doc, start) != first")
        .select("doc", "start", "end")
    )
    partial_matches = (
        longest_earlier_matches(sequences.select("sequence", "symbols"))
        .groupBy("sequence", expr("int(offset + length) AS end"))
        .agg(expr("min(offset) AS offset"))
        .join(sequences, "sequence")
        .filter(
            f"{_array_sum_sql('slice(chars, offset + 1, end - offset)')} >= {min_chars}"
        )
        .selectExpr(
            "first.doc", "first.start + offset AS start", "first.start + end AS end"
        )
    )
    return full_matches.unionByName(partial_matches)


def _array_sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0L, (total, number) -> total + number)"


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the `doc`, `line_no`, `chars` and id (`symbol`) of lines that occur more than once.

    `chars` is 0 for whitespace-only lines.
    """
    hashed_lines = expr(
        r"""transform(split(text, '\n'), line -> struct(
            unhex(md5(line)) AS digest, if(line RLIKE r'(?U)\S', length(line), 0) AS chars))"""
    )
    lines = scratch_table(
        docs.select(doc_key(), hashed_lines.alias("lines"))
        .selectExpr("doc", "posexplode_outer(lines) AS (line_no, line)")
        .select("doc", "line_no", "line.*")
    )
    repeated_digests = (
        lines.groupBy("digest").count().filter("count > 1").select("digest")
    )
    # Ids assigned in digest order are uncorrelated with position, which keeps the sweeps short.
    line_ids = repeated_digests.sortWithinPartitions("digest")
    line_ids = checkpoint(line_ids.withColumn("symbol", monotonically_increasing_id()))
    return lookup_join(lines, line_ids, ["digest"], "inner")


def _group_consecutive_lines(lines: DataFrame) -> DataFrame:
    """Group consecutive lines into segments with `doc`, `start`, `symbols`, `chars`, `digest`."""
    starts_sql = """filter(
        sequence(0, size(lines) - 1), i -> i = 0 OR lines[i].line_no > lines[i - 1].line_no + 1)"""
    segments_sql = """transform(
        starts, (i, k) -> slice(lines, i + 1, nvl(get(starts, k + 1), size(lines)) - i))"""
    return (
        lines.groupBy("doc")
        .agg(expr("sort_array(collect_set(struct(line_no, symbol, chars))) AS lines"))
        .selectExpr("doc", "lines", f"{starts_sql} AS starts")
        .selectExpr("doc", f"explode({segments_sql}) AS lines")
        .selectExpr(
            "doc", "lines[0].line_no AS start", "lines.symbol AS symbols", "lines.chars"
        )
        .selectExpr("*", "unhex(md5(to_json(symbols))) AS digest")
    )
