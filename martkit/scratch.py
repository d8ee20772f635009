"""Checkpoints and temporary tables for intermediate results that must survive executor loss.

All data is written under the shared directory set in `spark.checkpoint.dir`. Returned DataFrames
read from it lazily, so cleanup is left to the cluster's retention policy.
"""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from martkit.session import is_local

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
MAX_SIZE_ESTIMATE_BYTES = 2**1024


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, configuring it if needed."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if shared_dir:
        if f"{PurePosixPath(urlparse(shared_dir).path)}/" not in (current_dir or ""):
            sc.setCheckpointDir(shared_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martkit-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root without creating the directory."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` as Parquet, which unlike `checkpoint` gives pruning and accurate sizes."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def save_and_measure(
    rows: DataFrame, save: Callable[[DataFrame], DataFrame], /, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Call `save` on `rows` and collect SQL aggregates as observed metrics in the same pass."""
    if not measures:
        return save(rows), {}
    observation = Observation()
    aggregates = [F.expr(f"{expr} AS `{name}`") for name, expr in measures.items()]
    saved_df = save(rows.observe(observation, *aggregates))
    return saved_df, observation.get


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and add a broadcast hint if its measured size is within the limit.

    The hint avoids shuffling the other side of the join, which adaptive query execution would
    start doing before it knew the size. Larger DataFrames use a regular shuffle join.
    """
    checkpointed_df, is_broadcastable = checkpoint_and_check_broadcastable(rows)
    return broadcast(checkpointed_df) if is_broadcastable else checkpointed_df


def checkpoint_and_check_broadcastable(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed DataFrame and whether it is small enough to broadcast."""
    size_expr = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    checkpointed_df, metrics = save_and_measure(rows, checkpoint, size=size_expr)
    return checkpointed_df, metrics["size"] <= BROADCAST_LIMIT_BYTES


def checkpoint_iteration(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the state of an iterative algorithm and collect metrics in the same pass.

    A checkpoint inherits its plan's size estimate, and every join multiplies that estimate until
    computing it stalls the planner. Once it exceeds `MAX_SIZE_ESTIMATE_BYTES`, the state is
    written to a scratch table instead, which resets the estimate.
    """

    def materialize(state_df: DataFrame) -> DataFrame:
        exceeds_limit = estimate_size_bytes(state_df) > MAX_SIZE_ESTIMATE_BYTES
        return scratch_table(state_df) if exceeds_limit else checkpoint(state_df)

    return save_and_measure(rows, materialize, **measures)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For a plain scan, it is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
