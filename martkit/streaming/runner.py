"""Run streaming queries into warehouse tables with no data loss or duplicates on restart."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martkit.functions.json import ALLOW_DUPLICATE_KEYS_CONF
from martkit.operators.relational import last_per_key
from martkit.session import overridden
from martkit.sources.tables import SCHEMAS
from martkit.sources.warehouse import Warehouse

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_source_stream(
    spark: SparkSession, input_dir: str, source: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that arrive in `input_dir`, with the declared schema of `source`."""
    reader = spark.readStream.schema(SCHEMAS[source]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, no matter how late the duplicates arrive.

    Streaming `distinct` does no partial aggregation before its shuffle. Rows are therefore first
    deduplicated per input partition, so that a heavily duplicated row does not skew one task.
    """
    return (
        stream_df.withColumn("_salt", spark_partition_id())
        .distinct()
        .drop("_salt")
        .distinct()
    )


@dataclass(frozen=True)
class LiveTable:
    """A handle to running streaming queries, with a `read` function for the table they maintain."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    def wait(self) -> "LiveTable":
        """Block until the queries terminate. If one fails, stop them all and raise its error."""
        try:
            while active_queries := [query for query in self.queries if query.isActive]:
                active_queries[0].awaitTermination(1)
                self._raise_if_failed()
            self._raise_if_failed()
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _raise_if_failed(self) -> None:
        for query in self.queries:
            if (error := query.exception()) is not None:
                raise error


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that a stream upserts into by writing only the changed rows.

    Changed rows are appended to `<name>_changes` with their batch ID. `name` is a view of the
    latest row per key, excluding keys whose latest row has its `removal_flag` column set to true.
    Replays are idempotent: a replayed batch appends the same rows with the same ID, and the view
    deduplicates them. Periodic compaction drops superseded rows.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    removal_flag: str | None = None
    batches_per_compaction: int = 50

    def apply(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one micro-batch, with at most one row per key, and return the current rows."""
        batch_df = updates_df.withColumn("_batch", lit(batch_id).cast("bigint"))
        changelog_df = self.warehouse.append(self._changes, batch_df)
        if (batch_id + 1) % self.batches_per_compaction == 0:
            self.warehouse.replace(
                self._changes, last_per_key(changelog_df, self.keys, ["_batch"])
            )
        return self._publish(changelog_df)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._publish(self.warehouse.register(self._changes))

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def _publish(self, changelog_df: DataFrame) -> DataFrame:
        columns = [
            name
            for name in changelog_df.columns
            if name not in ("_batch", self.removal_flag)
        ]
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _batch DESC)"
        ranked_sql = f"SELECT *, {rank_expr} AS _age FROM {self.warehouse.sql_name(self._changes)}"
        is_current = f"_age = 1 AND NOT {self.removal_flag or 'false'}"
        query = f"SELECT {', '.join(columns)} FROM ({ranked_sql}) WHERE {is_current}"
        return self.warehouse.publish_view(self.name, query)


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries, checkpointing each in the warehouse under its table's name.

    With a trigger `interval` such as "1 minute", queries run until stopped. Without one, they
    process the available data and terminate. `state_partitions` cannot be changed after a query's
    first start.
    """

    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None

    def append(self, name: str, stream_df: DataFrame) -> LiveTable:
        """Append a stream to a table with exactly-once semantics."""
        location = f"{self._home(name)}/rows"
        query = self._start(
            name, stream_df.writeStream.format("parquet").option("path", location)
        )
        publish = partial(
            self.warehouse.publish_table, name, location, stream_df.schema
        )
        publish()
        return LiveTable((query,), publish)

    def replace(self, name: str, agg_df: DataFrame) -> LiveTable:
        """Overwrite a table with the complete result of a small aggregation after each batch."""
        query = self.for_each_batch(
            name,
            agg_df,
            lambda batch_df, _: self.warehouse.replace(name, batch_df),
            "complete",
        )
        return LiveTable((query,), partial(self.warehouse.read, name))

    def upsert(self, table: UpsertTable, agg_df: DataFrame) -> LiveTable:
        """Upsert the aggregate rows updated by each micro-batch into `table`."""
        return LiveTable(
            (self.for_each_batch(table.name, agg_df, table.apply),), table.read
        )

    def for_each_batch(
        self,
        name: str,
        agg_df: DataFrame,
        handler: Callable[[DataFrame, int], object],
        mode: str = "update",
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to `handler`, which must be idempotent for replays."""
        return self._start(
            name, agg_df.writeStream.outputMode(mode).foreachBatch(handler)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {**STATE_STORE_SETTINGS, ALLOW_DUPLICATE_KEYS_CONF: "true"}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings when it starts.
        with overridden(self.warehouse.spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self._home(name)}/state"
            )

    def _home(self, name: str) -> str:
        return f"{self.warehouse.root}/live-tables/{name}"
