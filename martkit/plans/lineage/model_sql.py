"""Parse model SQL to extract the columns that each output column references.

The parser is regex-based and covers the common model structure: CTEs and subqueries, each made of
one or more `SELECT`s over joined tables. If any part of a statement fails to match, the whole
model is marked as unsupported rather than given best-effort lineage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    exists,
    explode_outer,
    expr,
    flatten,
    format_string,
    get,
    greatest,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from martkit.functions.patterns import (
    GROUP,
    LIST_ITEM,
    IDENTIFIER,
    QUOTED,
    split_on_brackets,
    find_all,
    resolved_name,
    resolved_names,
)
from martkit.functions.scalars import let, non_empty

# Keywords that are not column references, split into those that are or end a value and the rest.
VALUE_KEYWORDS = (
    """current_catalog current_date current_role current_schema current_time
    current_timestamp current_user end false isnull localtime localtimestamp notnull null
    session_user true user""".split()
)
OPERATOR_KEYWORDS = (
    """all and any array as asc between both case desc distinct div else escape for
    from ilike in is leading like not or overlaps placing similar some symmetric then to trailing
    when where""".split()
)

# Matches a quoted identifier, a string literal, a comment, or any other run of text.
_LEXEME_PATTERN = r"""(?s)"[^"]*+"|(?:'[^']*+')++|--[^\n]*+|/\*.*?\*/|[^"'/-]++|."""
# Matches templates, parameters, multiple statements and unterminated comments or quotes.
# Braces and @ are reserved as internal placeholders.
_UNSUPPORTED_SYNTAX_PATTERN = (
    rf"""(?s)\A(?:{IDENTIFIER}|{QUOTED}|(?!/\*)[^{{}}@$;"'])*+."""
)

_QUALIFIED_NAME_PATTERN = rf"{IDENTIFIER}(?:\.{IDENTIFIER})*+"
_ATOM_PATTERN = rf"(?:distinct\s+from\b|within\s+group\b|{_QUALIFIED_NAME_PATTERN}|{QUOTED}|{GROUP}|[^()\[\]])"
_TRAILING_CLAUSE_KEYWORDS = "where|group|having|order|limit|offset"
_CLAUSE_PATTERN = rf"(?:(?!(?:from|{_TRAILING_CLAUSE_KEYWORDS}|select|into|window|union|intersect|except)\b){_ATOM_PATTERN})*+"
_SELECT_PATTERN = (
    rf"(?i)\G(?:\A|union\s+(?:all\b|distinct\b)?)\s*select\b\s*+"
    rf"(?:distinct\s+on\s*{GROUP}|distinct\b|all\b)?"
    rf"({_CLAUSE_PATTERN})(?:from\b({_CLAUSE_PATTERN}))?(?:(?:{_TRAILING_CLAUSE_KEYWORDS})\b{_CLAUSE_PATTERN})*+"
)
_CTE_PATTERN = rf"(?i)({IDENTIFIER})\s+as\s*(?:(?:not\s+)?materialized\s*)?@(\d+)\s*"
_WITH_CLAUSE_PATTERN = rf"(?i)\A\s*with\s+{_CTE_PATTERN}(?:,\s*{_CTE_PATTERN})*+"
_INCOMPLETE_EXPR_PATTERN = r"(?i)(?:\A|[-+/%<>=|,:.]|(?<![.\w])(?:and|as|by|from|is|not|on|or|then|where))\s*\z"

# Capture the table name or subquery placeholder, and the alias, of each `FROM` clause item.
_JOIN_PATTERN = r"(?:,|(?:(?:inner|cross|(?:left|right|full)(?:\s+outer)?)\s+)?join\b)"
_FROM_ITEM_PATTERN = (
    rf"(?i)\G(?:\A|{_JOIN_PATTERN})\s*+({_QUALIFIED_NAME_PATTERN}|@\d+)\s*+"
    rf"(?:(?:as\s+)?+(?!on\b|natural\b|{_JOIN_PATTERN})({IDENTIFIER})\s*+)?(?:on\b(?:(?!{_JOIN_PATTERN}){_ATOM_PATTERN})++)?"
)

_STAR_PATTERN = rf"\A\s*+(?:({_QUALIFIED_NAME_PATTERN})\.)?\*\s*+\z"
_ALIAS_PATTERN = rf"(?i)\bas\b\s*({IDENTIFIER})\s*+\z"
_TYPE_PATTERN = (
    rf"(?:double\s+precision\b|(?:character|bit)\s+varying\b|{_QUALIFIED_NAME_PATTERN})(?:\s*[({{][\d,\s]*[)}}])?"
    r"(?:\s+with(?:out)?\s+time\s+zone\b)?"
)
_INTERVAL_UNIT_PATTERN = r"(?:year|month|day|hour|minute|second)\b"
_FRAME_BOUND_PATTERN = (
    r"(?:current\s+row|(?:unbounded|\d+|interval\s*'')\s+(?:preceding|following))"
)
# Group 1 captures expression tokens. The earlier alternatives consume syntax that would otherwise
# be mistaken for column names.
_TOKEN_PATTERN = (
    rf"(?i)(?:::|as\s|collate\s)\s*{_TYPE_PATTERN}|(?:partition|order)\s+by\b|nulls\s+(?:first|last)\b"
    rf"|(?:rows|range|groups)\s+(?:between\s+{_FRAME_BOUND_PATTERN}\s+and\s+)?{_FRAME_BOUND_PATTERN}|within\s+group\b"
    rf"|is\s+(?:not\s+)?unknown\b|(?<=')\s*{_INTERVAL_UNIT_PATTERN}(?:\s+to\s+{_INTERVAL_UNIT_PATTERN})?|{_TYPE_PATTERN}\s*(?=')"
    rf"|(at\s+time\s+zone\b|extract\s*[({{]\s*\w+|{_QUALIFIED_NAME_PATTERN}(?:\s*(?:[({{]|=>))?|\d[\w.]*+|\S)"
)
# A select item without an alias is named after its column or its outermost function.
_IMPLICIT_NAME_PATTERN = (
    rf"(?i)\A\s*(?:cast\s*\(\s*({_QUALIFIED_NAME_PATTERN})\s+as\b[^()]*\)"
    rf"|({_QUALIFIED_NAME_PATTERN})(?:\s*(?:filter|over|within\s+group)?\s*{GROUP})*+)(?:\s*::\s*{_TYPE_PATTERN})*+\s*\z"
)


def parse_select_blocks(models_df: DataFrame) -> DataFrame:
    """Parse each model's `compiled_code` into one row per `SELECT`.

    `relation` is what the `SELECT` defines: the model's `fqn`, or `fqn#<number>` for a nested
    query. `matched` is true if it was fully parsed. `tables` holds the `relation` and `alias` of
    each input, `items` the select list, and `names` the output column names.
    """
    code = array_join(
        transform(find_all("compiled_code", _LEXEME_PATTERN), _mask_comment_or_string),
        "",
    )
    code = regexp_replace(code, r";\s*\z", "")
    select_lists = regexp_extract_all("body", lit(_SELECT_PATTERN), 1)
    selects_df = (
        models_df.select("fqn", let(code, _split_query_blocks).alias("blocks"))
        .withColumn("named", _extract_ctes(col("blocks")))
        .select("*", posexplode_outer("blocks").alias("block", "text"))
        .withColumn("body", regexp_replace("text", _WITH_CLAUSE_PATTERN, ""))
        .withColumn(
            "names",
            transform(find_all(get(select_lists, 0), LIST_ITEM), _get_output_name),
        )
        .withColumns(
            {
                "list": select_lists,
                "from": regexp_extract_all("body", lit(_SELECT_PATTERN), 2),
            }
        )
        .selectExpr("* EXCEPT (list, `from`)", "inline_outer(arrays_zip(list, `from`))")
        .withColumn("items", find_all("list", LIST_ITEM))
    )
    return selects_df.select(
        "fqn",
        expr("if(block = size(blocks) - 1, fqn, fqn || '#' || block) AS relation"),
        _is_supported_select().eqNullSafe(True).alias("matched"),
        transform(
            _extract_group_pairs(col("from"), _FROM_ITEM_PATTERN), _resolve_table
        ).alias("tables"),
        "items",
        "names",
    )


def extract_column_references(blocks_df: DataFrame) -> DataFrame:
    """Return one row per output column (`relation`, `column_name`) and referenced `read_column`.

    `read_column` is null if the output references no columns. `candidates` lists the relations
    that the reference may resolve to. A `*` is left unexpanded in both column fields.
    """
    candidate_tables_sql = (
        "filter(tables, t -> nvl(get(mention, size(mention) - 2) = t.alias, true))"
    )
    return (
        blocks_df.selectExpr(
            "*", "inline(arrays_zip(items, names)) AS (item, column_name)"
        )
        .withColumn("mention", explode_outer(_extract_column_paths(col("item"))))
        .selectExpr(
            "fqn",
            "relation",
            "column_name",
            "try_element_at(mention, -1) AS read_column",
            f"{candidate_tables_sql}.relation AS candidates",
        )
    )


def _mask_comment_or_string(lexeme: Column) -> Column:
    """Replace a comment with a space and a string literal with `''`, so no pattern matches inside."""
    is_comment = lexeme.startswith("--") | lexeme.startswith("/*")
    return when(is_comment, " ").when(lexeme.like("'%'"), "''").otherwise(lexeme)


def _split_query_blocks(code: Column) -> Column:
    """Split SQL into query blocks, inner ones first, replacing each nested query with `@<number>`.

    Within a block, all but the outermost brackets are rewritten, so `GROUP` matches regardless of
    nesting depth. Returns null if the brackets are unbalanced or the syntax is unsupported.
    """

    def consume_segment(state: Column, segment: Column) -> Column:
        def make_state(
            texts: Column, depths: Column, completed_blocks: Column = state["done"]
        ) -> Column:
            return struct(
                texts.alias("texts"),
                depths.alias("depths"),
                completed_blocks.alias("done"),
            )

        def stack_tail(field: str, start: int = 2) -> Column:
            return F.slice(state[field], start, size(state[field]))

        text = get(state["texts"], 0)
        depth = get(state["depths"], 0)
        open_count = segment.isin("(", "[").cast("int")
        close_count = segment.isin(")", "]").cast("int")
        is_nested_bracket = (open_count + close_count == 1) & (depth + open_count > 1)
        masked_segment = when(
            is_nested_bracket, translate(segment, "()[]", "{}+}")
        ).otherwise(segment)
        updated_texts = concat(array(concat(text, masked_segment)), stack_tail("texts"))
        parent_text = concat(
            get(state["texts"], 1), format_string(" @%d ", size(state["done"]))
        )
        popped_stacks = concat(array(parent_text), stack_tail("texts", 3)), stack_tail(
            "depths"
        )
        completed_blocks = array_append(state["done"], text)
        pushed_stacks = array_prepend(state["texts"], ""), array_prepend(
            state["depths"], 0
        )
        return (
            when(segment == "@", make_state(*pushed_stacks))
            .when(
                (segment == ")") & (depth == 0),
                make_state(*popped_stacks, completed_blocks),
            )
            .otherwise(
                make_state(
                    updated_texts,
                    concat(
                        array(depth + open_count - close_count), stack_tail("depths")
                    ),
                )
            )
        )

    def finalize_blocks(state: Column) -> Column:
        return when(state["depths"] == lit([0]), concat(state["done"], state["texts"]))

    def mark_subquery_starts(segments: Column) -> Column:
        def mark_segment(segment: Column, i: Column) -> Column:
            is_subquery_start = (segment == "(") & get(segments, i + 1).rlike(
                r"(?i)\A\s*(select|with)\b"
            )
            return when(is_subquery_start, "@").otherwise(segment)

        return transform(segments, mark_segment)

    initial_state = expr(
        """CAST(struct(array(''), array(0), array())
            AS struct<texts: array<string>, depths: array<int>, done: array<string>>)"""
    )
    segments = let(split_on_brackets(code), mark_subquery_starts)
    return when(
        ~code.rlike(_UNSUPPORTED_SYNTAX_PATTERN),
        aggregate(segments, initial_state, consume_segment, finalize_blocks),
    )


def _extract_ctes(blocks: Column) -> Column:
    """Return each CTE's block `number`, its `name`, and the block that defines it (`defined_in`)."""

    def extract_block_ctes(text: Column, block_index: Column) -> Column:
        def to_cte_struct(pair: Column) -> Column:
            number = pair[1].cast("int")
            name = resolved_name(pair[0])
            return struct(
                number.alias("number"),
                name.alias("name"),
                block_index.alias("defined_in"),
            )

        return transform(
            _extract_group_pairs(
                regexp_extract(text, _WITH_CLAUSE_PATTERN, 0), _CTE_PATTERN
            ),
            to_cte_struct,
        )

    return flatten(transform(blocks, extract_block_ctes))


def _is_supported_select() -> Column:
    """Check that a `SELECT` is fully parsed and its items align with the output column names."""

    def is_blank(text: Column) -> Column:
        return text.rlike(r"\A\s*\z")

    is_union = regexp_count("body", lit(_SELECT_PATTERN)) > 1
    return (
        is_blank(regexp_replace("body", _SELECT_PATTERN, ""))
        & is_blank(regexp_replace("from", _FROM_ITEM_PATTERN, ""))
        & ~col("body").rlike(_INCOMPLETE_EXPR_PATTERN)
        & (array_join("items", ",") == col("list"))
        & (size("items") == greatest(size("names"), lit(1)))
        & ~exists(
            "items",
            lambda item: item.rlike(_INCOMPLETE_EXPR_PATTERN) | item.contains("@"),
        )
        & ~(is_union & exists("items", lambda item: item.rlike(_STAR_PATTERN)))
    )


def _resolve_table(path_and_alias: Column) -> Column:
    """Resolve a `FROM` item to its `relation` and `alias`.

    An unqualified name resolves to an earlier CTE if one is in scope. Otherwise, any missing
    qualifiers are taken from the model's `fqn`.
    """
    path = path_and_alias[0]
    parts = resolved_names(path_and_alias[0])
    block_index = col("block")
    matching_ctes = F.filter(
        "named",
        lambda cte: (array(cte["name"]) == parts)
        & block_index.between(cte.number + 1, cte.defined_in),
    )
    source_block = when(path.startswith("@"), substr(path, lit(2)))
    source_block = coalesce(
        source_block, array_max(matching_ctes["number"]).cast("string")
    )
    prefix_length = greatest(4 - size(parts), lit(1))
    fqn_parts = concat(F.slice(split("fqn", r"\."), 1, prefix_length), parts)
    relation = coalesce(
        concat("fqn", lit("#"), source_block), array_join(fqn_parts, ".")
    )
    table_name = try_element_at(parts, lit(-1))
    alias = coalesce(non_empty(resolved_name(path_and_alias[1])), table_name, path)
    return struct(relation.alias("relation"), alias.alias("alias"))


def _is_column(token: Column) -> Column:
    return token.rlike(rf"\A{_QUALIFIED_NAME_PATTERN}\z") & ~lower(token).isin(
        *VALUE_KEYWORDS, *OPERATOR_KEYWORDS
    )


def _extract_implicit_alias(tokens: Column) -> Column:
    """Return the last token if it is an identifier directly after a complete value, else null."""
    prev_token, last_token = (try_element_at(tokens, lit(index)) for index in (-2, -1))
    follows_value = (
        _is_column(prev_token)
        | lower(prev_token).isin(*VALUE_KEYWORDS)
        | prev_token.rlike(r"\A[\d)\]']")
    )
    return when(follows_value & _is_column(last_token), last_token)


def _get_output_name(item: Column) -> Column:
    implicit_name = concat(
        *(regexp_extract(item, _IMPLICIT_NAME_PATTERN, group) for group in (1, 2))
    )
    explicit_alias = non_empty(regexp_extract(item, _ALIAS_PATTERN, 1))
    raw_name = coalesce(
        explicit_alias,
        let(find_all(item, _TOKEN_PATTERN, 1), _extract_implicit_alias),
        implicit_name,
    )
    name = coalesce(try_element_at(resolved_names(raw_name), lit(-1)), lit("?column?"))
    return when(item.rlike(_STAR_PATTERN), "*").otherwise(name)


def _extract_column_paths(item: Column) -> Column:
    """Return each column referenced in a select item as an array of name parts."""

    def to_column_paths(tokens: Column) -> Column:
        alias_count = _extract_implicit_alias(tokens).isNotNull().cast("int")
        expr_tokens = F.slice(tokens, 1, size(tokens) - alias_count)
        return array_distinct(
            transform(F.filter(expr_tokens, _is_column), resolved_names)
        )

    star_paths = array(
        array_append(resolved_names(regexp_extract(item, _STAR_PATTERN, 1)), "*")
    )
    tokens = find_all(regexp_replace(item, _ALIAS_PATTERN, ""), _TOKEN_PATTERN, 1)
    return when(item.rlike(_STAR_PATTERN), star_paths).otherwise(
        let(tokens, to_column_paths)
    )


def _extract_group_pairs(text: Column, pattern: str) -> Column:
    """Return the first two capture groups of every match as an array of pairs."""
    groups = (regexp_extract_all(text, lit(pattern), group) for group in (1, 2))
    return zip_with(*groups, lambda first, second: array(first, second))
