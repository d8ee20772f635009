"""Read SQL dump files, plain or compressed, as numbered lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace

from martkit.scratch import broadcast_if_small, scratch_table
from martkit.sources.files import FilePath


def by_file(path: Column) -> Column:
    """Use the file path as the dump ID, treating each file as a separate dump."""
    return path


def by_folder(path: Column) -> Column:
    """Use the parent directory as the dump ID, for dumps split into files at line boundaries."""
    return regexp_replace(path, "/[^/]*$", "")


def read_dump_files(
    spark: SparkSession,
    location: str,
    get_dump_id: Callable[[Column], Column] = by_file,
) -> DataFrame:
    """Read a file or directory tree as `dump_id`, 1-based `line_no` and `line_text`.

    `get_dump_id` derives the dump ID from a file path. Files with the same ID are concatenated in
    path order. Hidden files raise an error, since Spark would skip them and the restore would be
    silently incomplete.

    An uncompressed file is read by many tasks, each of which only knows the line order within its
    own split. The lines are therefore materialized once with their positions, then numbered using
    cumulative line counts per split. Materializing also parallelizes downstream work on gzip
    files, which must be decompressed by a single task.
    """
    if not FilePath(spark, location).exists():
        raise FileNotFoundError(f"there is no dump file or folder at {location}")
    if hidden_paths := ", ".join(FilePath(spark, location).hidden_paths()):
        raise ValueError(
            f"Spark skips names that start with _ or a dot; rename {hidden_paths}"
        )
    lines_df = scratch_table(
        spark.read.text(location, lineSep="\n", recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
            r"if(endswith(value, '\r'), left(value, len(value) - 1), value) AS line_text",
        )
    )
    cumulative_window = Window.partitionBy("dump_id").orderBy("path", "split")
    offsets_df = (
        lines_df.groupBy("path", "split")
        .agg(expr("count(*) AS lines"), expr("max(position) AS last_position"))
        .withColumn("dump_id", get_dump_id(col("path")))
        .withColumn("last_line_no", F.sum("lines").over(cumulative_window))
        .selectExpr("path", "split", "dump_id", "last_line_no - last_position AS shift")
    )
    return lines_df.join(broadcast_if_small(offsets_df), ["path", "split"]).selectExpr(
        "dump_id", "position + shift AS line_no", "line_text"
    )
