"""Keyword and similarity search over catalog tables."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr

from martkit.operators.relational import with_costly_column
from martkit.operators.similarity import find_similar_items


def search(entities: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the active entities that match all `terms` as whole words, with a relevance `score`.

    A term scores 3 in the table name, 2 in a column name and 1 in any description.
    """
    if not terms or not all(term.isalnum() for term in terms):
        raise ValueError(
            "give at least one search term, each of letters and digits only"
        )
    fields_by_weight = {
        3: col("table_name"),
        2: concat_ws(" ", "column_list.column_name"),
        1: concat_ws(" ", "description", "column_list.description"),
    }
    term_scores = [
        sum(
            text.rlike(_whole_word_pattern(term)).cast("int") * weight
            for weight, text in fields_by_weight.items()
        )
        for term in sorted({term.lower() for term in terms})
    ]
    matches_df = entities.filter("NOT deleted")
    for score in term_scores:
        matches_df = matches_df.filter(score > 0)
    return matches_df.select("fqn", sum(term_scores).alias("score"))


def find_similar_tables(
    entities: DataFrame, threshold: Fraction = Fraction(4, 5), min_columns: int = 3
) -> DataFrame:
    """Return one near-duplicate for each active table that has any, with column-name similarity."""
    column_names_sql = "array_distinct(transform(array_compact(column_list.column_name), n -> lower(n)))"
    active_df = entities.filter("NOT deleted").withColumnRenamed("fqn", "id")
    column_sets_df = with_costly_column(
        active_df, "elements", expr(column_names_sql)
    ).select("id", "elements")
    pairs_df = find_similar_items(
        column_sets_df.filter(f"size(elements) >= {min_columns}"), threshold
    )
    return pairs_df.toDF("fqn", "similar_fqn", "similarity")


def _whole_word_pattern(term: str) -> str:
    """Build a case-insensitive regex that matches `term` with no adjacent letter or digit."""
    case_variants = (
        {c for c in (char, char.upper()) if c.lower() == char} for char in term
    )
    term_pattern = "".join(
        f"[{''.join(sorted(variants))}]" for variants in case_variants
    )
    return rf"(?:\A|[^\p{{L}}\p{{N}}]){term_pattern}(?![\p{{L}}\p{{N}}])"
