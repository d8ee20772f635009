r"""Locate the COPY blocks in a dump and map each data line to its table.

Outside a block, a line `COPY schema.table (column, ...) FROM stdin;` opens one. The block ends at
the line `\.` or at the end of the dump. Every line in between is data, even if it looks like a
header.

Classifying a line therefore depends on all preceding lines. To avoid reading a dump sequentially
in a single task, lines are grouped into pages, each page is reduced to a fixed-size summary, and
only the summaries are processed in order. The result is a small table of line ranges (spans) that
is joined back to the lines.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    first,
    lag,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)

from martkit.functions.aggregates import row_count
from martkit.functions.patterns import find_all, unquoted
from martkit.scratch import broadcast_if_small, checkpoint

# The binary archive signature, the COPY block terminator, and the patterns for parsing headers.
BINARY_SIGNATURE = "PGDMP"
COPY_TERMINATOR = "\\."
TABLE_NAME_PATTERN = r'(?:"[^"]*+"|[^\s."(])++\.(?:"[^"]*+"|[^\s"(])++'
COPY_HEADER_PATTERN = rf"(?s)\ACOPY ({TABLE_NAME_PATTERN}) \((.+)\) FROM stdin;\z"
HEADER_COLUMN_PATTERN = r'(?! )(?:"[^"]*+"|[^,])++'

LINES_PER_PAGE = 16_384

# Keep only markers that open or close a block: a header after a header is data, and a terminator
# after a terminator is a no-op.
_BOUNDARY_MARKERS_SQL = """filter(
    marks, (mark, i) -> i = 0 OR isnull(mark.header) != isnull(marks[i - 1].header))"""


def parse_header_columns(header: Column | str) -> Column:
    """Extract the column names from a COPY header, preserving any quoting."""
    return find_all(
        regexp_extract(header, COPY_HEADER_PATTERN, 2), HEADER_COLUMN_PATTERN
    )


class DumpText:
    """SQL dumps as rows of `dump_id`, `line_no` and `line_text`. Line numbers may have gaps."""

    def __init__(self, lines_df: DataFrame, page_lines: int = LINES_PER_PAGE) -> None:
        self._page_lines = page_lines
        self._lines = lines_df.selectExpr(
            "dump_id", "line_no", "line_text", f"line_no DIV {page_lines} AS page"
        )

    def dumps(self) -> DataFrame:
        """Return each dump's `line_count`, `is_binary` and `cut_off` (truncated inside a block)."""
        return self._pages.groupBy("dump_id").agg(
            expr("sum(line_count) AS line_count"),
            expr("min_by(starts_binary, page) AS is_binary"),
            expr("max(try_element_at(marks, -1)).header IS NOT NULL AS cut_off"),
        )

    @cached_property
    def spans(self) -> DataFrame:
        """Line ranges of the COPY blocks, one row per block and page. Binary dumps have none.

        `after` and `before` are exclusive bounds on a span's data lines; null means the page
        boundary. `header`, `table_name` and `header_columns` describe the block, `opens_block`
        flags its first span, and `block_line` is a representative line number within the block.
        """
        prepend_header_sql = (
            "array_prepend(marks, struct(bigint(NULL) AS line_no, header)) AS marks"
        )
        spans_df = (
            self._pages.join(self._headers_open_at_page_start(), ["dump_id", "page"])
            .selectExpr("dump_id", "page", prepend_header_sql)
            .selectExpr("dump_id", "page", f"{_BOUNDARY_MARKERS_SQL} AS turns")
            .selectExpr("*", "posexplode(turns) AS (i, turn)")
            .filter("turn.header IS NOT NULL")
        )
        return broadcast_if_small(
            spans_df.select(
                "dump_id",
                "page",
                expr("turn.line_no AS after"),
                expr("get(turns, i + 1).line_no AS before"),
                expr("i > 0 AS opens_block"),
                regexp_extract("turn.header", COPY_HEADER_PATTERN, 1).alias(
                    "table_name"
                ),
                transform(parse_header_columns("turn.header"), unquoted).alias(
                    "header_columns"
                ),
                "turn.header",
                expr(f"nvl(turn.line_no, page * {self._page_lines}) AS block_line"),
            )
        )

    def data_lines(self, spans_df: DataFrame | None = None) -> DataFrame:
        """Return the data lines in `spans_df` (default: all spans) with their block metadata."""
        joined_df = self._against(self.spans if spans_df is None else spans_df, "inner")
        return joined_df.drop(
            "page", "span_dump", "span_page", "after", "before", "opens_block"
        )

    def other_lines(self) -> DataFrame:
        """Return the non-data lines of plain-text dumps, with their `page`."""
        return self._against(self.spans, "left_anti").join(
            self._binary, "dump_id", "left_anti"
        )

    def table_totals(self, spans_df: DataFrame | None = None) -> DataFrame:
        """Return `block_count` and `data_lines` per dump and table, including empty blocks."""
        group_keys = ["dump_id", "table_name"]
        spans_df = self.spans if spans_df is None else spans_df
        blocks_df = spans_df.filter("opens_block").selectExpr(
            *group_keys, "true AS is_block"
        )
        return (
            blocks_df.unionByName(
                self.data_lines(spans_df).selectExpr(*group_keys, "false AS is_block")
            )
            .groupBy(*group_keys)
            .agg(
                expr("count_if(is_block) AS block_count"),
                expr("count_if(NOT is_block) AS data_lines"),
            )
        )

    @cached_property
    def _binary(self) -> DataFrame:
        return broadcast_if_small(self.dumps().filter("is_binary").select("dump_id"))

    @cached_property
    def _pages(self) -> DataFrame:
        """Page summaries with ordered `marks`, each holding header text or null for a terminator."""
        line_text = col("line_text")
        line_no = col("line_no")
        is_header = line_text.startswith("COPY ") & line_text.rlike(COPY_HEADER_PATTERN)
        marker = struct(
            line_no, when(line_text != COPY_TERMINATOR, line_text).alias("header")
        )
        first_signature_line = F.min(
            when(line_text.startswith(BINARY_SIGNATURE), line_no)
        )
        pages_df = self._lines.groupBy("dump_id", "page").agg(
            row_count().alias("line_count"),
            first_signature_line.eqNullSafe(F.min(line_no)).alias("starts_binary"),
            collect_list(
                when(is_header | (line_text == COPY_TERMINATOR), marker)
            ).alias("marks"),
        )
        sorted_markers_df = pages_df.withColumn("marks", sort_array("marks"))
        return checkpoint(
            sorted_markers_df.withColumn("marks", expr(_BOUNDARY_MARKERS_SQL))
        )

    def _headers_open_at_page_start(self) -> DataFrame:
        """Return the `header` of the block, if any, open at the start of each plain-text dump page.

        The block open at the end of a page starts at the first header since the last terminator.
        """
        dump_window = Window.partitionBy("dump_id").orderBy("page")
        since_terminator_window = Window.partitionBy("dump_id", "ends_so_far").orderBy(
            "page"
        )
        return (
            self._pages.selectExpr(
                "dump_id",
                "page",
                "starts_binary",
                "exists(marks, mark -> mark.header IS NULL) AS has_end",
                "try_element_at(marks, -1).header AS last_header",
            )
            .withColumn("is_binary", first("starts_binary").over(dump_window))
            .withColumn("ends_so_far", count_if("has_end").over(dump_window))
            .withColumn(
                "left_open",
                first("last_header", ignorenulls=True).over(since_terminator_window),
            )
            .withColumn("header", lag("left_open").over(dump_window))
            .filter("NOT is_binary")
            .select("dump_id", "page", "header")
        )

    def _against(self, spans_df: DataFrame, how: str) -> DataFrame:
        spans_df = spans_df.withColumnsRenamed(
            {"dump_id": "span_dump", "page": "span_page"}
        )
        join_condition = """dump_id = span_dump AND page = span_page
            AND coalesce(line_no > after, true) AND coalesce(line_no < before, true)"""
        return self._lines.join(spans_df, expr(join_condition), how)
