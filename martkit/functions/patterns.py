"""Java regular expressions for extracting identifiers and lists from SQL text.

A regex cannot match arbitrarily nested brackets. `prune_nested_brackets` handles any depth and
strips the deeper levels so that a regex can match the rest.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substr,
    transform,
    translate,
    when,
)

# An unquoted or double-quoted identifier, and any quoted text.
IDENTIFIER = r'(?:(?:"[^"]*+")++|[\p{L}_][\p{L}\p{N}_$]*+)'
QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""

# A pair of parentheses or square brackets with no nested brackets.
GROUP = rf"""(?:[(\[](?:[^()\[\]"']++|{QUOTED})*+[)\]])"""
# One item of a comma-separated list. Commas inside quotes or a `GROUP` are not delimiters.
LIST_ITEM = rf"""(?:[^,()\[\]"']++|{QUOTED}|{GROUP})++"""


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from every match, dropping empty strings."""
    return array_remove(regexp_extract_all(text, lit(pattern), group), "")


def split_on_brackets(text: Column) -> Column:
    """Split `text` on unquoted parentheses and square brackets, keeping them as tokens."""
    return find_all(text, rf"""(?s)(?:[^()\[\]"']++|{QUOTED})++|.""")


def prune_nested_brackets(text: Column, depth: int) -> Column:
    """Remove bracketed groups nested deeper than `depth`. Return null if unbalanced."""

    def consume_token(acc: Column, token: Column) -> Column:
        token_depth = acc["depth"] + token.isin("(", "[").cast("int")
        next_depth = token_depth - token.isin(")", "]").cast("int")
        output = when(token_depth <= depth, concat(acc["text"], token)).otherwise(
            acc["text"]
        )
        return struct(
            when(next_depth >= 0, next_depth).alias("depth"), output.alias("text")
        )

    initial = expr("struct(nullif(0, 1) AS depth, '' AS text)")
    return aggregate(
        split_on_brackets(text),
        initial,
        consume_token,
        lambda acc: when(acc.depth == 0, acc.text),
    )


def unquoted(name: Column) -> Column:
    """Strip the double quotes from an identifier, if present."""
    return coalesce(_unquote_identifier(name), name)


def resolved_name(name: Column) -> Column:
    """Like `unquoted`, but fold unquoted identifiers to lowercase, as the database does."""
    return coalesce(
        _unquote_identifier(name), translate(name, ascii_uppercase, ascii_lowercase)
    )


def resolved_names(text: Column | str) -> Column:
    """Apply `resolved_name` to each identifier in a qualified name or a list."""
    return transform(find_all(text, IDENTIFIER), resolved_name)


def _unquote_identifier(name: Column) -> Column:
    inner_text = substr(name, lit(2), length(name) - 2)
    return when(name.startswith('"'), replace(inner_text, lit('""'), lit('"')))
