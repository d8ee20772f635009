r"""Split the text outside a dump's blocks into SQL statements and resolve each one's database.

A semicolon terminates a statement unless it is inside quotes or a comment, which may have started
any number of lines earlier. As with blocks, no task scans a whole dump sequentially: each page
computes its final lexer state for every possible initial state, and only these transitions are
applied in order.
"""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from martkit.functions.patterns import IDENTIFIER, QUOTED, find_all, resolved_name
from martkit.operators.ordered import OrderedGroups
from martkit.plans.dumps.blocks import COPY_HEADER_PATTERN, DumpText
from martkit.scratch import checkpoint

# The command that switches databases, and the database in use before the first such command.
CONNECT_PATTERN = rf"\A\\connect\s+({IDENTIFIER})\s*\z"
DEFAULT_DATABASE = "postgres"

# Opening and closing delimiters for strings, quoted identifiers, comments and function bodies.
DELIMITER_PAIRS = {"'": "'", '"': '"', "/*": "*/", "$$": "$$"}

# Sentinels inserted into the text. _RESET replaces a COPY header or connect command and resets the
# lexer state. _CUT and the line number prefix each DDL start line, ending the previous statement.
_RESET, _CUT = "\x00", "\x01"
_DDL_START_PATTERN = r"(?i)\A\s*(create|alter)\b"
_TABLE_DDL_PATTERN = r"(?is)\A(-?\d+)\s+((?:create(?:\s+\w+){0,2}?|alter)\s+table\b.*)"

_LEXER_STATES = ["", *DELIMITER_PAIRS]
_OPENING_DELIMITER_PATTERN = "|".join(map(re.escape, DELIMITER_PAIRS))


def extract_table_statements(dumps: DumpText) -> DataFrame:
    """Extract the CREATE TABLE and ALTER TABLE statements that begin at the start of a line.

    Each row has `dump_id`, `database_name`, the starting `line_no`, and the `text` with comments
    stripped. The text of a complete statement ends in a semicolon.
    """
    stripped_text = regexp_replace(
        "text", rf"(?s)({QUOTED}++)|--[^\n]*+|/\*.*?(?:\*/|\z)", "$1 "
    )
    statements = (
        _statements(dumps)
        .select("dump_id", stripped_text.alias("text"))
        .filter(col("text").rlike(_TABLE_DDL_PATTERN))
        .withColumn(
            "line_no", regexp_extract("text", _TABLE_DDL_PATTERN, 1).cast("bigint")
        )
        .withColumn("text", regexp_extract("text", _TABLE_DDL_PATTERN, 2))
    )
    return with_database(dumps, statements)


def with_database(dumps: DumpText, df: DataFrame) -> DataFrame:
    """Add the `database_name` in use at each row's `dump_id` and `line_no`."""
    connect_lines = dumps.other_lines().filter(col("line_text").rlike(CONNECT_PATTERN))
    target_database = resolved_name(
        regexp_extract("line_text", CONNECT_PATTERN, 1)
    ).alias("switches_to")
    combined = df.unionByName(
        connect_lines.select("dump_id", "line_no", target_database),
        allowMissingColumns=True,
    )
    return (
        OrderedGroups.of(checkpoint(combined), ["dump_id"], ["line_no"])
        .with_last_before("database_name", col("switches_to"))
        .rows.filter("switches_to IS NULL")
        .drop("switches_to")
        .fillna({"database_name": DEFAULT_DATABASE})
    )


def _statements(dumps: DumpText) -> DataFrame:
    """Return the `text` of the marked DDL statements and a few others, reassembled across pages."""
    terminators = f";{_RESET}{_CUT}"
    fragment_pattern = rf"\G(?:{_quote_or_comment_pattern(rf'(?={_RESET})|\z')}|[^{terminators}])*+[{terminators}]"
    pages = checkpoint(
        _get_pages_with_lexer_state(dumps)
        .withColumn("pieces", find_all(concat("open", "text"), fragment_pattern))
        .selectExpr(
            "* EXCEPT (text)",
            "substr(open || text, length(array_join(pieces, '')) + 1) AS rest",
        )
    )
    running_count = F.sum(size("pieces")).over(
        Window.partitionBy("dump_id").orderBy("page")
    )
    page_offsets = pages.select(
        "dump_id", "page", (running_count - size("pieces")).alias("first_number")
    )
    return (
        pages.join(page_offsets, ["dump_id", "page"])
        .selectExpr("*", "posexplode(array_append(pieces, rest)) AS (i, piece)")
        .filter(r"i IN (0, size(pieces)) OR piece RLIKE '^-?[0-9]'")
        .selectExpr("*", "if(i = 0, substr(piece, length(open) + 1), piece) AS text")
        .groupBy("dump_id", expr("first_number + i"))
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(page, text))).text, '') AS text"
            )
        )
    )


def _quote_or_comment_pattern(fallback_end: str) -> str:
    """Build a regex for a line comment, or a delimited span ended by its closer or `fallback_end`."""
    patterns = [rf"--[^\n{_RESET}]*+"]
    for opener, closer in (map(re.escape, pair) for pair in DELIMITER_PAIRS.items()):
        patterns.append(
            rf"{opener}(?:(?!{closer})[^{_RESET}])*+(?:{closer}|{fallback_end})"
        )
    return "|".join(patterns)


def _get_pages_with_lexer_state(dumps: DumpText) -> DataFrame:
    """Return each page's `text` with sentinels, and the delimiter, if any, `open` at its start."""
    line = col("line_text")
    marked_line = (
        when(line.startswith("\\connect") | line.rlike(COPY_HEADER_PATTERN), _RESET)
        .when(
            line.rlike(_DDL_START_PATTERN),
            format_string(f"{_CUT}%d %s\n", "line_no", line),
        )
        .otherwise(concat(line, lit("\n")))
    )
    lines = sort_array(collect_list(struct("line_no", marked_line.alias("text"))))
    by_page = dumps.other_lines().groupBy("dump_id", "page")
    pages = checkpoint(by_page.agg(array_join(lines["text"], "").alias("text")))

    unclosed_pattern = rf"(?s)\A(?:{_quote_or_comment_pattern(_RESET)}|(?!{_OPENING_DELIMITER_PATTERN}).)*+({_OPENING_DELIMITER_PATTERN})?"
    end_states = [
        regexp_extract(concat(lit(state), "text"), unclosed_pattern, 1)
        for state in _LEXER_STATES
    ]
    state_scan_expr = """aggregate(
        pages, array(''), (states, page) -> array_append(states, map_from_arrays(
            starts, page.endings)[element_at(states, -1)]))"""
    start_states = (
        pages.select(
            "dump_id", struct("page", array(*end_states).alias("endings")).alias("page")
        )
        .groupBy("dump_id")
        .agg(
            expr("sort_array(collect_list(page)) AS pages"),
            lit(_LEXER_STATES).alias("starts"),
        )
        .selectExpr(
            "dump_id",
            f"inline(arrays_zip(pages.page, {state_scan_expr})) AS (page, open)",
        )
    )
    return pages.join(start_states, ["dump_id", "page"])
