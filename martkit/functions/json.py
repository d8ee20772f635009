"""Strict JSON parsing and lossless editing, built on Spark's variant type.

`from_json` accepts invalid JSON, coerces numbers to strings and nulls a whole array if one element
has the wrong type. A variant preserves each value's type, so a bad cast affects only that element.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    concat,
    create_map,
    format_string,
    lit,
    map_concat,
    map_filter,
    raise_error,
    regexp_count,
    regexp_replace,
    replace,
    to_json,
    to_variant_object,
    translate,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from martkit.functions.scalars import let

# With this setting the last value of a duplicate key wins. Without it, Spark rejects the document.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Random sentinel, so input cannot collide with it accidentally or maliciously.
_TAG = uuid.uuid4().hex[:16]

# JSON token patterns. `_CONTAINER` matches an array or object whose contents have been replaced by
# placeholders: S for a string, V for any other value.
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_CONTAINER = r"\[(?:[SV](?:,[SV])*+)?\]|\{(?:S:[SV](?:,S:[SV])*+)?\}"

# A variant rounds numbers of more than 38 digits, normalizes 1.0 to 1 and replaces lone surrogates
# with "?". To preserve these values verbatim, `parse_exact` escapes them as tagged strings.
_NEXT_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)({_NUMBER})(?=\s*+[,\]}}])'
_HIGH = r"[dD][89abAB]\p{XDigit}{2}"
_LOW = r"[dD][c-fC-F]\p{XDigit}{2}"
_SURROGATE = f"u(?:{_HIGH}|{_LOW})"
_NEXT_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|\\u{_HIGH}\\u{_LOW}|\\(?!{_SURROGATE}).)*+)\\({_SURROGATE})"
)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys. Needed for sessions not created by `build_session`."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


def parse(text: Column, schema: str = "variant", name: Column | None = None) -> Column:
    """Parse `text` as `schema`, returning null unless it is exactly one JSON value of that type.

    Keys must match exactly. A missing or mistyped nested value becomes null without affecting the
    others. Any value can be read as `string`; only a JSON string can be read as `binary`.

    Valid JSON is never treated as malformed. If it exceeds Spark's limits, the job fails with an
    error that includes the document's `name`.
    """
    # Spark ignores trailing content after the first value, so wrap the text in an array with a
    # sentinel. The sentinel is at index 1 only if the text is exactly one value.
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_TAG}"]')))
    error_message = format_string(
        "the JSON document %s is valid, but Spark cannot read it: it has over 128 MB, 1,000 levels"
        f" or 20 million characters in a string, or it repeats a key while {ALLOW_DUPLICATE_KEYS_CONF} is off",
        lit("at hand") if name is None else name.cast("string"),
    )

    def unwrap(envelope: Column) -> Column:
        is_single_value = try_variant_get(envelope, "$[1]", "string") == _TAG
        value = when(is_single_value, try_variant_get(envelope, "$[0]", schema))
        return value.when(is_json(text), raise_error(error_message))

    return let(wrapped, unwrap)


def is_json(text: Column) -> Column:
    """Check whether `text` is a single JSON value of any size or depth. Slower than parsing it."""

    def collapse_level(tokens: Column, _: Column) -> Column:
        collapsed = regexp_replace(tokens, _CONTAINER, "V")
        return when(tokens.isin("S", "V"), tokens).when(
            tokens.rlike(_CONTAINER), collapsed
        )

    def is_single_value(tokens: Column) -> Column:
        passes = array_repeat(lit(0), regexp_count(tokens, lit(r"[\[{]")))
        return coalesce(
            aggregate(passes, tokens, collapse_level).isin("S", "V"), lit(False)
        )

    strings_masked = regexp_replace(translate(text, "SV", "??"), _STRING, "S")
    scalars_masked = regexp_replace(strings_masked, f"{_NUMBER}|true|false|null", "V")
    return let(regexp_replace(scalars_masked, r"[ \t\r\n]++", ""), is_single_value)


def parse_exact(text: Column, name: Column | None = None) -> Column:
    """Like `parse`, but preserve values verbatim for `json_text`, `json_set` and `render`."""
    numbers_escaped = regexp_replace(text, _NEXT_NUMBER, f'$1"{_TAG}<$2>{_TAG}"')
    return parse(
        regexp_replace(numbers_escaped, _NEXT_LONE_SURROGATE, f"$1~{_TAG}$2"), name=name
    )


def render(document: Column) -> Column:
    """Serialize a variant produced by `parse_exact` back to JSON text."""
    text = to_json(document)
    for marker, original in ((f'"{_TAG}<', ""), (f'>{_TAG}"', ""), (f"~{_TAG}", "\\")):
        text = replace(text, lit(marker), lit(original))
    return text


def json_value(value: Column) -> Column:
    """Convert any value to a variant holding its string representation."""
    return value.cast("string").cast("variant")


def json_text(document: Column, path: Sequence[str]) -> Column:
    """Extract the value at a key path: unquoted for strings, as JSON text for other types.

    Returns null if the value is missing or JSON null, or if a parent is not an object. Lone
    surrogates cannot be encoded in UTF-8, so they become the Unicode replacement character.
    """
    value = try_variant_get(document, _variant_path(path), "variant")
    text = render(value)
    string_value = regexp_replace(
        value.cast("string"), f"~{_TAG}{_SURROGATE}", "\ufffd"
    )
    return when(text.startswith('"'), string_value).when(text != "null", text)


def json_set(document: Column, path: Sequence[str], value: Column) -> Column:
    """Set the variant `value` at a key path in `document`, preserving all other fields.

    The leaf key is added or replaced. Returns null if a parent is missing or is not an object, so
    callers can detect such documents and leave them unchanged.
    """
    if not path:
        return value
    key = lit(path[0])

    def set_field(fields: Column) -> Column:
        other_fields = map_filter(fields, lambda name, _: name != key)
        return let(
            json_set(try_element_at(fields, key), path[1:], value),
            lambda new_value: when(
                new_value.isNotNull(),
                to_variant_object(map_concat(other_fields, create_map(key, new_value))),
            ),
        )

    return let(try_variant_get(document, "$", "map<string,variant>"), set_field)


def _variant_path(keys: Sequence[str]) -> str:
    return "$" + "".join(f"['{key}']" if '"' in key else f'["{key}"]' for key in keys)
