"""Text fingerprints that support computing a paragraph-level diff between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of the text's distinct paragraphs. Each
digest is added to one cell in each of three subtables. Subtracting two tables cancels their shared
digests, and any cell left with a single digest (a pure cell) can be decoded. Peeling that digest
exposes more pure cells, until the table is empty (Eppstein, Goodrich, Uyeda and Varghese, 2011). If
peeling stalls, both sketches are rebuilt with more cells.

All operations are built-in Spark expressions on a single row. Tables store only non-empty cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    flatten,
    get,
    lit,
    pmod,
    raise_error,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from martkit.functions.scalars import let
from martkit.llm.documents import unpack_row

NUM_SUBTABLES = 3
# Cells per subtable. Usually enough to decode 25 differing paragraphs.
DEFAULT_SUBTABLE_WIDTH = 16
# Enough retries for the table to grow larger than any text that Spark can hold.
GROWTH, RETRIES = 4, 20
# Each round peels all pure cells. A table that needs more rounds is nearly full and is retried.
PEELING_ROUNDS = 24

_CELL_FIELDS = ("place", "count", "digest", "checksum")
_EMPTY_CELL = f"struct({', '.join(f'0L AS {name}' for name in _CELL_FIELDS)})"


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct `xxhash64` digests of non-empty lines, or an empty array for null."""
    paragraphs = split(replace(coalesce(text, lit("")), lit("\r\n"), lit("\n")), "\n")
    return array_distinct(
        transform(array_remove(paragraphs, ""), lambda p: xxhash64(p))
    )


def fingerprint(text: Column | str, width: int = DEFAULT_SUBTABLE_WIDTH) -> Column:
    """Return the serialized IBLT of `text`. `width` bounds its size regardless of text length."""
    return _serialize_cells(_build_sketch(paragraph_digests(text), lit(width)), width)


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Return the `removed` and `added` digests and the `likeness` of two fingerprinted texts.

    The result is null if either fingerprint is null, their widths differ, or the diff is too large
    to decode at that width. `compare_versions` always returns a result, but requires the texts.
    """
    old_width, new_width = (
        substring_index(side, "|", 1).cast("bigint") for side in (old, new)
    )

    def compare(old_cells: Column) -> Column:
        peeled = _subtract_and_peel(old_cells, _deserialize_cells(new), old_width)
        return let(
            peeled, lambda p: when(_is_fully_peeled(p), _build_diff(old_cells, p))
        )

    return when(old_width == new_width, let(_deserialize_cells(old), compare))


def compare_versions(
    df: DataFrame, base_col: str, *other_cols: str, width: int = DEFAULT_SUBTABLE_WIDTH
) -> DataFrame:
    """Compare the text in `base_col` with the text in each of `other_cols`, row by row.

    Adds `<name>_fingerprint` for every compared column. For each of `other_cols`, also adds a
    `<name>_change` struct with the `removed` and `added` digests, the `likeness` (Jaccard
    similarity of the paragraph sets) and the `width` at which peeling succeeded.

    Paragraph order and duplicates are ignored. A null or empty text has no paragraphs, and two
    such texts have a likeness of 1.
    """
    text_cols = [base_col, *other_cols]
    digests = [
        paragraph_digests(name).alias(f"digests_{i}")
        for i, name in enumerate(text_cols)
    ]
    sketches = {
        f"cells_{i}": _build_sketch(col(f"digests_{i}"), lit(width))
        for i in range(len(text_cols))
    }
    changes = {f"change_{i}": _change(i, width) for i in range(1, len(text_cols))}
    sketched_df = df.select(struct("*").alias("row"), *digests).withColumns(sketches)
    return unpack_row(
        sketched_df.withColumns(changes),
        **{
            f"{name}_fingerprint": _serialize_cells(col(c), width)
            for name, c in zip(text_cols, sketches)
        },
        **{f"{name}_change": col(change) for name, change in zip(other_cols, changes)},
    )


def _change(version: int, width: int) -> Column:
    """Diff version 0 against `version`, retrying with wider tables until decoding succeeds."""

    def retry(peeled: Column, _: Column) -> Column:
        next_width = peeled["width"] * GROWTH
        old, new = (
            _build_sketch(col(f"digests_{i}"), next_width) for i in (0, version)
        )
        return when(_is_fully_peeled(peeled), peeled).otherwise(
            _subtract_and_peel(old, new, next_width)
        )

    def finish(peeled: Column) -> Column:
        decode_error = raise_error("two versions could not be reconciled at any width")
        return when(
            _is_fully_peeled(peeled), _build_diff(col("cells_0"), peeled)
        ).otherwise(decode_error)

    first_attempt = _subtract_and_peel(
        col("cells_0"), col(f"cells_{version}"), lit(width).cast("bigint")
    )
    return aggregate(array_repeat(lit(0), RETRIES), first_attempt, retry, finish)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _cell_updates(digests: Column, count: int, width: Column) -> Column:
    """Return the cell updates, one per subtable, for inserting each digest `count` times."""

    def build_cell(digest: Column, subtable: int) -> Column:
        return _named_struct(
            place=subtable * width + pmod(xxhash64(digest, lit(subtable)), width),
            count=lit(count).cast("bigint"),
            digest=digest,
            checksum=xxhash64(digest),
        )

    return flatten(
        transform(
            digests, lambda d: array(*(build_cell(d, i) for i in range(NUM_SUBTABLES)))
        )
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    return _merge_cells(_cell_updates(digests, 1, width))


def _merge_cells(updates: Column) -> Column:
    """Aggregate updates into one cell per `place`, dropping cells that cancel out."""

    def add_cell(acc: Column, cell: Column) -> Column:
        return _named_struct(
            place=cell["place"],
            count=acc["count"] + cell["count"],
            digest=acc["digest"].bitwiseXOR(cell["digest"]),
            checksum=acc["checksum"].bitwiseXOR(cell["checksum"]),
        )

    def sum_by_place(cells: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~get(cells, i - 1)["place"].eqNullSafe(get(cells, i)["place"])

        def sum_range(start: Column, end: Column) -> Column:
            return aggregate(
                F.slice(cells, start + 1, end - start), expr(_EMPTY_CELL), add_cell
            )

        boundaries = F.filter(sequence(lit(0), size(cells)), is_boundary)
        return let(
            boundaries,
            lambda b: transform(b, lambda start, k: sum_range(start, get(b, k + 1))),
        )

    merged = let(sort_array(updates), sum_by_place)
    return F.filter(merged, lambda cell: (cell["count"] != 0) | (cell["checksum"] != 0))


def _subtract_and_peel(old: Column, new: Column, width: Column) -> Column:
    """Subtract two tables and peel, returning leftover `cells` and `removed`/`added` digests."""

    def get_pure_digests(cells: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (
                cell["checksum"] == xxhash64(cell["digest"])
            )

        return array_distinct(F.filter(cells, is_pure)["digest"])

    def peel(state: Column, _: Column) -> Column:
        def remove_digests(digests: Column) -> Column:
            inverse_updates = _cell_updates(digests[0], -1, width), _cell_updates(
                digests[1], 1, width
            )
            return _named_struct(
                cells=_merge_cells(concat(state["cells"], *inverse_updates)),
                removed=concat(state["removed"], digests[0]),
                added=concat(state["added"], digests[1]),
                stuck=size(flatten(digests)) == 0,
                width=width,
            )

        pure_digests = array(
            get_pure_digests(state["cells"], 1), get_pure_digests(state["cells"], -1)
        )
        return when(state["stuck"] | _is_fully_peeled(state), state).otherwise(
            let(pure_digests, remove_digests)
        )

    negated = transform(new, lambda cell: cell.withField("count", -cell["count"]))
    cells = _merge_cells(concat(old, negated))
    empty = array().cast("array<bigint>")
    initial_state = _named_struct(
        cells=cells, removed=empty, added=empty, stuck=lit(False), width=width
    )
    return aggregate(array_repeat(lit(0), PEELING_ROUNDS), initial_state, peel)


def _is_fully_peeled(peeled: Column) -> Column:
    return size(peeled["cells"]) == 0


def _build_diff(old: Column, peeled: Column) -> Column:
    removed = sort_array(peeled["removed"])
    added = sort_array(peeled["added"])
    old_size = (
        aggregate(old["count"], lit(0.0), lambda acc, count: acc + count)
        / NUM_SUBTABLES
    )
    similarity = try_divide(old_size - size(removed), old_size + size(added))
    similarity = coalesce(similarity, lit(1.0))
    return _named_struct(
        removed=removed, added=added, likeness=similarity, width=peeled["width"]
    )


def _serialize_cells(cells: Column, width: int) -> Column:
    def encode(cell: Column) -> Column:
        return concat_ws(":", *(F.hex(cell[name]) for name in _CELL_FIELDS))

    return concat(lit(f"{width}|"), array_join(transform(cells, encode), ","))


def _deserialize_cells(encoded: Column | str) -> Column:
    def decode(cell: Column) -> Column:
        values = transform(split(cell, ":"), lambda n: conv(n, 16, -10).cast("bigint"))
        return _named_struct(**{name: values[i] for i, name in enumerate(_CELL_FIELDS)})

    cells = array_remove(split(substring_index(encoded, "|", -1), ","), "")
    return transform(cells, decode)
