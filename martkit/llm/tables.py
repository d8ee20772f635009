"""Schemas and a reader for the training corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.sources.tables import get_source_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, selecting the `SCHEMAS` columns present and casting them to their types.

    Missing columns are allowed because corpora come from many producers, and most operators need
    only an id and a text.
    """
    raw_df = spark.read.parquet(get_source_path(source_dir, table_name))
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if field.name in raw_df.columns
    ]
    return raw_df.select(*(raw_df[field.name].cast(field.dataType) for field in fields))
