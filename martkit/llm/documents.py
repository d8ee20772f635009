"""Build document keys and join per-document findings back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from martkit.scratch import broadcast_if_small


def doc_key() -> Column:
    """Return the non-null `doc` key column used to identify and order documents."""
    return expr("""struct(
            doc_id IS NULL AS unnamed, CAST(doc_id AS bigint) AS doc_id, xxhash64(text) AS text_hash
        )""").alias("doc")


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join `findings` on `doc`, packing the `docs` columns into `row` to avoid name collisions.

    The texts are shuffled only if the measured size of `findings` is too large to broadcast.
    """
    packed_docs = docs.select(doc_key(), struct("*").alias("row"))
    return packed_docs.join(broadcast_if_small(findings), "doc", how)


def unpack_row(packed_docs: DataFrame, **updates: Column) -> DataFrame:
    """Expand the `row` struct into columns, replacing or appending those given in `updates`."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return packed_docs.select(row.alias("row")).select("row.*")


def exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc` key is not in `excluded_docs`."""
    return unpack_row(join_findings(docs, excluded_docs.select("doc"), "left_anti"))


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc`, `text` and `label` for the rows whose `doc_id` is labeled 0 or 1.

    Null labels, other values and ids with conflicting labels are ignored.
    """
    valid_labels = (
        labels.selectExpr("doc_id", "CAST(label AS int) AS label")
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("if(min(label) = max(label), min(label), NULL) AS label"))
        .filter("label IS NOT NULL")
    )
    labeled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(valid_labels), "doc_id"
    )
    return labeled_docs.select(doc_key(), "text", "label")
