"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

    spark-submit corpus_pipeline.py SOURCE_FOLDER OUTPUT_FOLDER

The source folder contains `documents`, `labels` and `benchmark`. Each stage's output is written as
Parquet to the shared checkpoint folder, so losing an executor does not recompute earlier stages.

Null and empty texts are processed like any other but are never sampled into the mix. Duplicate
rows get the same result, ties are broken by the smaller id, and empty input produces an empty mix.
Stages return only the columns of `documents`; the last stage adds `epoch` and `mix_offset`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from martkit.llm.decontamination import decontaminate
from martkit.llm.line_dedup import drop_repeated_lines
from martkit.llm.mixing import mix_sources
from martkit.llm.quality import filter_by_quality, train_quality_model
from martkit.llm.queries import DEFAULT_MIX_CONFIG, training_labels
from martkit.llm.simhash import drop_near_duplicates
from martkit.llm.tables import read_corpus
from martkit.scratch import scratch_table
from martkit.session import build_session, release_freed_memory

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on `labels`. Keep all if there are no labels."""
    release_freed_memory(spark)
    model = train_quality_model(docs, training_labels(spark, sf_dir, "quality"))
    return filter_by_quality(docs.select(COLUMNS), model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences (first occurrence wins) and update `n_chars`. Keep all rows."""
    release_freed_memory(spark)
    n_chars = when(col("removed_lines") > 0, length("text")).otherwise(col("n_chars"))
    return (
        drop_repeated_lines(docs.select(COLUMNS))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts without words form one cluster."""
    release_freed_memory(spark)
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table."""
    release_freed_memory(spark)
    return decontaminate(docs.select(COLUMNS), read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight for up to three epochs, and assign the training order."""
    release_freed_memory(spark)
    return mix_sources(docs.select(COLUMNS), DEFAULT_MIX_CONFIG)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. The result's sort key is `mix_offset`."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="where to write the mix; it must not exist yet")
    args = parser.parse_args()
    mixed_df = run(build_session("corpus pipeline"), args.source)
    mixed_df.orderBy("mix_offset").write.parquet(args.output)


if __name__ == "__main__":
    main()
