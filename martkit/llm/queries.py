"""Queries that run each operator with production settings on a directory of source tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, size

from martkit.llm.credentials import SECRET_PATTERNS, find_secrets
from martkit.llm.decontamination import benchmark_overlap
from martkit.llm.likelihood import score_likelihood
from martkit.llm.line_dedup import drop_repeated_lines
from martkit.llm.mixing import MixConfig, round_robin_weights, plan_mix
from martkit.llm.quality import MIN_SCORE, train_quality_model
from martkit.llm.simhash import near_duplicate_groups
from martkit.llm.tables import read_corpus
from martkit.llm.toxicity import score_toxicity, train_toxicity_model

DEFAULT_MIX_CONFIG = MixConfig(round_robin_weights([1, 2, 3]), max_epochs=3)
TOXICITY_THRESHOLD = 0.3


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one label column, excluding the 25% held out for classifier evaluation."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_classifier_holdout())
    return labels.select("doc_id", col(label_col).alias("label"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its number of flagged clauses."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    scored = score_toxicity(docs, model)
    return scored.select(
        *_prediction_columns(TOXICITY_THRESHOLD), size("clauses").alias("n_clauses")
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-likelihood under a model trained on 90% of the documents."""
    is_holdout = in_fold(0, 10)
    scored = score_likelihood(read_corpus(spark, data_dir, "documents"), ~is_holdout)
    return scored.select("doc_id", is_holdout.alias("held_out"), *scored.columns[1:])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's strong findings, and list all findings as kind:start:end.

    A strong finding spans its full match, so for an assignment it starts at the variable name.
    """

    def format_spans_sql(findings_sql: str) -> str:
        start = "if(f.strong, f.match_start, f.start)"
        span = f"concat_ws(':', f.kind, {start}, f.end)"
        sort_struct = f"struct({start} AS start, NOT f.strong AS weak, i AS place, {span} AS span)"
        return f"array_join(sort_array(transform({findings_sql}, (f, i) -> {sort_struct})).span, ',')"

    strong_kinds = [pattern.kind for pattern in SECRET_PATTERNS if pattern.strong]
    return find_secrets(read_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in strong_kinds
        ),
        f"sha2({format_spans_sql('filter(findings, f -> f.strong)')}, 256) AS base_sha256",
        f"{format_spans_sql('findings')} AS spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    plan = plan_mix(read_corpus(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_quality_model(docs, training_labels(spark, data_dir, "quality"))
    return docs.select("doc_id", model.score().alias("score")).select(
        *_prediction_columns(MIN_SCORE)
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    return drop_repeated_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_classifier_holdout() -> Column:
    return in_fold(2, 4)


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    is_holdout = _is_classifier_holdout().alias("held_out")
    return [col("doc_id"), is_holdout, col("score"), predicted]
