"""A warehouse of views and versioned Parquet tables stored under one root directory."""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.functions import sql
from martkit.scratch import save_and_measure, new_scratch_path
from martkit.sources.files import FilePath, VersionedFolder
from martkit.sources.tables import SCHEMAS, read_with_schema, get_source_path

# Enough concurrency for one write to use the executors left idle by another's straggler tasks.
MAX_CONCURRENT_WRITES = 4

# Table properties that record the owning warehouse and the partition column.
_OWNER = "martkit.warehouse"
_PARTITIONED_BY = "martkit.partitioned_by"


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and data location: `location`, or one directory per partition value."""

    location: str
    schema: StructType
    partitioned_by: str = ""
    partitions: Mapping[str, str] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> "TableFiles":
        metadata = json.loads(text)
        return cls(**metadata | {"schema": StructType.fromJson(metadata["schema"])})


class Warehouse:
    """Publishes DataFrames under `schema.table` names in the session's catalog.

    Overwriting a Parquet table in place leaves no table at all if the write fails. Here each
    table is an external one over a `VersionedFolder`, and is pointed at a new version only once
    that is complete. A version holds its rows, or notes where they lie. The folders are the
    record: `read` goes by them alone, and `register` tells a catalog that does not know a table
    yet, as happens without a shared metastore.

    In the catalog, schemas start with `prefix`. A name that anyone else has published is refused.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = FilePath(spark, root).qualified()
        self._prefix = prefix
        # Hash the path because Spark redacts properties that contain words such as "secret".
        self._owner = hashlib.sha256(self.root.encode()).hexdigest()
        self._folders: dict[str, VersionedFolder] = {}
        self._attached: dict[str, TableFiles] = {}
        self._versions: dict[str, TableFiles] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create a temporary warehouse in the checkpoint directory, with a unique schema prefix."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def sql_name(self, name: str) -> str:
        """Return the qualified SQL identifier of a table or view, including the schema prefix."""
        schema, table = _split_table_name(name)
        return sql.identifier(self._prefix + schema, table)

    def table(self, name: str) -> DataFrame:
        """Return a published table or view from the catalog."""
        return self.spark.table(self.sql_name(name))

    def is_published(self, name: str) -> bool:
        """Return whether `name` exists in the catalog and is owned by this warehouse."""
        return (self._properties(name) or {}).get(_OWNER) == self._owner

    def create_schema(self, schema: str) -> None:
        """Create a schema if it does not exist."""
        name = sql.identifier(self._prefix + schema)
        location = sql.literal(f"{self.root}/{schema}")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")

    def folder(self, name: str) -> VersionedFolder:
        """Return the `VersionedFolder` for a table or any other atomically replaced output."""
        if name not in self._folders:
            self._folders[name] = VersionedFolder(
                self.spark, "/".join([self.root, *_split_table_name(name)])
            )
        return self._folders[name]

    def data_folder(self, name: str) -> str:
        """Return a unique path for data shared across tables or versions, without creating it."""
        return "/".join(
            [self.root, *_split_table_name(name), f"data-{uuid.uuid4().hex}"]
        )

    def files(self, name: str) -> TableFiles | None:
        """Return a table's current `TableFiles`, or None if it is not in the warehouse."""
        version_path = self.folder(name).current()
        if version_path is None:
            return self._attached.get(name)
        if version_path not in self._versions:
            if metadata := self.folder(name).note(version_path):
                self._versions[version_path] = TableFiles.from_json(metadata)
            else:
                schema = self.spark.read.parquet(version_path).schema
                self._versions[version_path] = TableFiles(version_path, schema)
        return self._versions[version_path]

    def location(self, name: str) -> str | None:
        """Return a table's current data location, or None if it is not in the warehouse."""
        return files.location if (files := self.files(name)) else None

    def attach(self, name: str, path: str, schema: str) -> DataFrame:
        """Register existing Parquet data as a table, without copying, until it is first replaced."""
        declared_schema = read_with_schema(self.spark, path, schema).schema
        self._attached[name] = TableFiles(
            FilePath(self.spark, path).qualified(), declared_schema
        )
        return self.register(name)

    def attach_source(self, name: str, source_dir: str, source_name: str) -> DataFrame:
        """Attach one of the source tables declared in `SCHEMAS`."""
        return self.attach(
            name, get_source_path(source_dir, source_name), SCHEMAS[source_name]
        )

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version of a table. Later replacements do not affect the DataFrame.

        For a partitioned table, `partitions` limits which partitions are listed and read.
        """
        files = self._current(name)
        paths = [files.location]
        if files.partitioned_by:
            selected_values = files.partitions if partitions is None else partitions
            paths = [
                path
                for value, path in files.partitions.items()
                if value in selected_values
            ]
        return self.spark.read.schema(files.schema).parquet(*paths)

    def register(self, name: str) -> DataFrame:
        """Register the current version of a table in the catalog."""
        files = self._current(name)
        if files.partitioned_by:
            return self._publish_partitions(name, files)
        return self.publish_table(name, files.location, files.schema)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return the published result. `rows` may read the table itself."""
        version_path = self.folder(name).replace(rows.write.parquet)
        self._versions[version_path] = TableFiles(version_path, rows.schema)
        return self.publish_table(name, version_path, rows.schema)

    def replace_and_measure(
        self, name: str, rows: DataFrame, /, **measures: str
    ) -> dict[str, Any]:
        """Replace a table and return SQL aggregates computed during the write."""
        return save_and_measure(rows, partial(self.replace, name), **measures)[1]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace independent tables concurrently, with separate commits, and return row counts."""

        def replace_and_count(name: str) -> int:
            return self.replace_and_measure(name, tables[name], rows="count(*)")["rows"]

        return dict(zip(tables, self.side_by_side(replace_and_count, tables)))

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        column: str,
        to_replace: Collection[str] | None = None,
    ) -> DataFrame:
        """Write `rows` partitioned by `column`, overwriting the partitions in `to_replace`.

        Partition values must be plain strings that need no escaping in a path. Other partitions
        keep their files. If `to_replace` is None, the whole table is replaced.
        """
        existing = {} if to_replace is None else self._current(name).partitions
        partitions = {
            value: path for value, path in existing.items() if value not in to_replace
        }
        data_dir = self.data_folder(name)
        rows.hint("rebalance", column).write.partitionBy(column).parquet(data_dir)
        for child in FilePath(self.spark, data_dir).child_names():
            if child.startswith(f"{column}="):
                partitions[child.removeprefix(f"{column}=")] = f"{data_dir}/{child}"
        schema = rows.drop(column).schema
        return self._point_at(name, TableFiles(data_dir, schema, column, partitions))

    def adopt(self, name: str, location: str, schema: StructType) -> DataFrame:
        """Point a table at a `data_folder` subdirectory. A missing one yields an empty table."""
        if not FilePath(self.spark, location).exists():
            FilePath(self.spark, f"{location}/_EMPTY").create()
        return self._point_at(name, TableFiles(location, schema))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the published result."""
        location = self.location(name)
        if location is None:
            return self.replace(name, rows)
        if location not in self._versions:
            return self.replace(name, self.read(name).unionByName(rows))
        rows.write.mode("append").parquet(location)
        return self.publish_table(name, location, rows.schema)

    def side_by_side[T, R](self, func: Callable[[T], R], items: Iterable[T]) -> list[R]:
        """Apply `func` to `items` concurrently in a thread pool and return the results in order."""
        with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
            return list(pool.map(inheritable_thread_target(self.spark)(func), items))

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view over published tables. No data is materialized."""
        if self._claim(name) is None:
            self.create_schema(_split_table_name(name)[0])
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(name)} {self._owned()} AS {query}"
        )
        return self.table(name)

    def publish_table(self, name: str, location: str, schema: StructType) -> DataFrame:
        """Create or update an external table over the Parquet files at `location`."""
        table = self.sql_name(name)
        fields = schema.toNullable().fields
        properties = self._claim(name)
        old_fields = self.table(name).schema.toNullable().fields if properties else []
        if (
            old_fields
            and old_fields == fields[: len(old_fields)]
            and not properties[_PARTITIONED_BY]
        ):
            if added_fields := fields[len(old_fields) :]:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD COLUMNS ({StructType(added_fields).toDDL()})"
                )
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {sql.literal(location)}")
        else:
            if old_fields:
                self.spark.sql(f"DROP TABLE {table}")
            self._create_table(name, TableFiles(location, schema))
        return self.table(name)

    def _publish_partitions(self, name: str, files: TableFiles) -> DataFrame:
        """Add partitions to a staging table and swap it in, so queries never see a partial table."""
        properties = self._claim(name)
        staging_name = f"{name}_{uuid.uuid4().hex[:8]}"
        self._create_table(staging_name, files)
        column = sql.identifier(files.partitioned_by)
        partition_specs = [
            f"PARTITION ({column} = {sql.literal(value)}) LOCATION {sql.literal(path)}"
            for value, path in files.partitions.items()
        ]
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(staging_name)} ADD {' '.join(partition_specs)}"
            )
        if properties:
            self.spark.sql(f"DROP TABLE {self.sql_name(name)}")
        self.spark.sql(
            f"ALTER TABLE {self.sql_name(staging_name)} RENAME TO {self.sql_name(name)}"
        )
        return self.table(name)

    def _create_table(self, name: str, files: TableFiles) -> None:
        self.create_schema(_split_table_name(name)[0])
        columns_ddl = files.schema.toNullable().toDDL()
        partition_col = files.partitioned_by
        partitioning = (
            f"PARTITIONED BY ({sql.identifier(partition_col)} string)"
            if partition_col
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.sql_name(name)} ({columns_ddl}) USING parquet {partitioning} "
            f"LOCATION {sql.literal(files.location)} {self._owned(partition_col)}"
        )

    def _point_at(self, name: str, files: TableFiles) -> DataFrame:
        self._versions[self.folder(name).replace(lambda _: None, files.to_json())] = (
            files
        )
        return self.register(name)

    def _current(self, name: str) -> TableFiles:
        if (files := self.files(name)) is None:
            raise LookupError(f"the warehouse at {self.root} holds no table {name}")
        return files

    def _owned(self, partitioned_by: str = "") -> str:
        column = sql.literal(partitioned_by)
        return f"TBLPROPERTIES ('{_OWNER}' = '{self._owner}', '{_PARTITIONED_BY}' = {column})"

    def _properties(self, name: str) -> dict[str, str] | None:
        if not self.spark.catalog.tableExists(self.sql_name(name)):
            return None
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name(name)}").collect()
        )

    def _claim(self, name: str) -> dict[str, str] | None:
        """Verify ownership of `name` and return its properties, or None if it does not exist."""
        properties = self._properties(name)
        if properties is not None and properties.get(_OWNER) != self._owner:
            raise ValueError(f"{name} is managed by someone else, not by {self.root}")
        return properties


def _split_table_name(name: str) -> list[str]:
    if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not schema.table in letters, digits and underscores"
        )
    return name.split(".")
