"""Suggest likely PII columns with a classifier trained on manually tagged column names."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    concat,
    exp,
    explode_outer,
    expr,
    least,
    lit,
    log,
    regexp_replace,
    transform,
)

from martkit.functions.scalars import words
from martkit.operators.skew import join_aggregate, lookup_join
from martkit.scratch import checkpoint, save_and_measure, scratch_table

PII_TAG = "pii"
# Smoothing strength: each feature gets this many pseudo-observations at the overall tag rate.
PRIOR_COLUMNS = 10


def build_labeled_examples(nodes: DataFrame, tag: str = PII_TAG) -> DataFrame:
    """Return each documented `column_name` in `nodes` with a boolean `tagged` label."""
    columns = nodes.selectExpr("inline(column_docs)").filter("column_name IS NOT NULL")
    is_tagged = array_contains("tags", tag).eqNullSafe(True)
    return columns.select("column_name", is_tagged.alias("tagged"))


@dataclass(frozen=True)
class NameModel:
    """Naive Bayes classifier over column name tokens, each flagged as leading or non-leading."""

    # Prior log-odds that a column is tagged.
    prior: float
    # Each feature's additive contribution to the log-odds.
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "NameModel":
        """Fit the model on examples with `column_name` and `tagged` columns."""
        name_counts, totals = save_and_measure(
            examples.groupBy("column_name").agg(
                expr("count_if(tagged) AS yes"), expr("count_if(NOT tagged) AS no")
            ),
            checkpoint,
            yes="coalesce(sum(yes), 0) + 1",
            no="coalesce(sum(no), 0) + 1",
        )
        prior = math.log(totals["yes"] / totals["no"])
        prior_positives = PRIOR_COLUMNS * totals["yes"] / (totals["yes"] + totals["no"])
        odds = (F.sum("yes") + prior_positives) / (
            F.sum("no") + (PRIOR_COLUMNS - prior_positives)
        )
        weights = (
            _explode_name_features(name_counts)
            .groupBy("feature")
            .agg((log(odds) - prior).alias("weight"))
        )
        return cls(prior, weights)

    def predict(self, columns: DataFrame) -> DataFrame:
        """Add a `pii_score` in [0, 1]. Each distinct `column_name` is scored once."""
        features = _explode_name_features(columns.select("column_name").distinct())
        # Decimal sums are order-independent, which keeps scores deterministic.
        weight_sum = expr("double(coalesce(sum(CAST(weight AS DECIMAL(12, 9))), 0))")
        scores = (
            join_aggregate(features, self.weights, "feature", "left")
            .groupBy("column_name")
            .agg((1 / (1 + exp(-self.prior - weight_sum))).alias("pii_score"))
        )
        scored = lookup_join(columns, scratch_table(scores), ["column_name"])
        return scored.select(*columns.columns, "pii_score")


def _explode_name_features(df: DataFrame) -> DataFrame:
    """Explode `column_name` into one row per distinct `feature`, or null if it has no tokens."""
    spaced_name = regexp_replace("column_name", r"(?<=\p{Ll})(?=\p{Lu})", " ")
    features = transform(
        words(spaced_name), lambda token, i: concat(least(i, lit(1)), token)
    )
    return df.withColumn("feature", explode_outer(array_distinct(features)))
