"""Restore every table in a set of dumps, using the schemas defined in the dumps themselves.

Definitions stay in DataFrames, and the lines of all tables are validated against them in one pass.
A Parquet file has a fixed schema, so there is one write job per group of tables sharing a schema.
"""

from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    lit,
    regexp_extract,
    size,
    split,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, StructField, StructType

from martkit.functions import sql
from martkit.operators.relational import with_costly_column
from martkit.plans.dumps.blocks import DumpText
from martkit.plans.dumps.definitions import DumpDefinitions
from martkit.plans.dumps.fields import (
    DECLARED_TABLES,
    NULL_MARKER,
    REJECT_COLUMNS,
    DUMP_ID_COLUMN,
    fits,
    cast_valid_field,
)
from martkit.plans.dumps.restore import (
    LINE_QUARANTINE_TABLE,
    RestoreReport,
    count_lines_by_outcome,
    reject_binary_dumps,
    build_restore_report,
    to_warehouse_table_name,
)
from martkit.scratch import broadcast_if_small, checkpoint, new_scratch_path
from martkit.sources.files import FilePath
from martkit.sources.warehouse import Warehouse

RESTORED_FILES = "restored.tables"
# Number of tables fetched to the driver per batch for writing or publishing.
TABLES_PER_BATCH = 1_000

_TABLE_ID_COLUMN = "restored_table"


def restore_all(
    warehouse: Warehouse, dumps: DumpText, by_database: bool = False
) -> RestoreReport:
    """Like `restore`, but for every table that has a definition or a COPY block in the dumps.

    Each table's schema is the union of its columns across all dumps. A column falls back to string
    if no dump gives it a known type, or if its types conflict in more than integer width. The
    report's `lines` also include the `column_types`. Tables with the same name are merged, unless
    `by_database` is set, which prefixes each schema name with its database name.
    """
    spark = warehouse.spark
    definitions = DumpDefinitions(dumps)
    plain_dump_count = reject_binary_dumps(warehouse, dumps)
    definitions.report_unreadable(warehouse)
    spans_df, columns_df = _apply_column_renames(definitions, by_database)
    tables_df = checkpoint(_merge_table_schemas(spans_df, columns_df))

    validated_df = _validate_lines(dumps, spans_df, tables_df)
    staging_path = new_scratch_path(spark, "lines")
    validated_df.write.partitionBy("shape").parquet(staging_path)
    rejected_df = (
        spark.read.schema(validated_df.schema)
        .parquet(staging_path)
        .filter("shape IS NULL")
    )
    rejected_df = rejected_df.select(*REJECT_COLUMNS)
    if plain_dump_count:
        rejected_df = warehouse.replace(LINE_QUARANTINE_TABLE, rejected_df)

    target = warehouse.data_folder(RESTORED_FILES)
    FilePath(spark, f"{target}/_STARTED").create()
    write = partial(
        _write_schema_group,
        warehouse,
        staging_path,
        validated_df.drop("shape").schema,
        target,
    )
    publish = partial(
        _publish, warehouse, target, validated_df.schema["dump_id"].dataType
    )
    for step, df in (
        (write, tables_df.select("shape", "columns").distinct()),
        (publish, tables_df),
    ):
        for batch in batched(df.toLocalIterator(), TABLES_PER_BATCH):
            warehouse.side_by_side(step, batch)

    totals_df = dumps.table_totals(broadcast_if_small(spans_df)).withColumn(
        "declared", lit(True)
    )
    column_types_sql = "array_join(transform(columns, c -> c.name || ' ' || c.type), ', ') AS column_types"
    line_counts_df = checkpoint(count_lines_by_outcome(totals_df, rejected_df))
    report_df = line_counts_df.join(tables_df, "table_name").selectExpr(
        *line_counts_df.columns, column_types_sql
    )
    return build_restore_report(
        warehouse,
        report_df,
        _sizes(tables_df, line_counts_df, target),
        plain_dump_count,
    )


def _apply_column_renames(
    definitions: DumpDefinitions, by_database: bool
) -> list[DataFrame]:
    """Return the spans and column definitions with legacy column names mapped to current ones."""
    rename_literals = [
        sql.literal(text)
        for table in DECLARED_TABLES
        for name, legacy_name in table.former_names.items()
        for text in (f"{table.name}.{legacy_name}", name)
    ]
    current_name_sql = f"nvl(map({', '.join(rename_literals)})[table_name || '.' || column_name], column_name)"
    renamed_header_columns = expr(
        f"transform(header_columns, column_name -> {current_name_sql})"
    )
    table_name = expr(
        "database_name || '_' || table_name" if by_database else "table_name"
    )
    spans_df = definitions.spans.withColumn("header_columns", renamed_header_columns)
    columns_df = definitions.columns().withColumn("column_name", expr(current_name_sql))
    return [df.withColumn("table_name", table_name) for df in (spans_df, columns_df)]


def _merge_table_schemas(spans_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return each table's merged `columns`, name hash (`table_id`) and schema hash (`shape`)."""
    header_columns_df = spans_df.filter("opens_block").selectExpr(
        "table_name", "posexplode(header_columns) AS (listed_at, column_name)"
    )
    # Integer type names sort alphabetically from widest to narrowest, so min() picks the widest.
    is_compatible_sql = (
        "min(data_type) = max(data_type) OR every(data_type LIKE '%int')"
    )
    merged_type_sql = f"if({is_compatible_sql}, min(data_type), 'string')"
    column_sql = f"struct(column_name AS name, {merged_type_sql} AS type) AS column"
    sort_key_sql = (
        "struct(count(position) = 0, nvl(avg(position), avg(listed_at))) AS place"
    )
    return (
        columns_df.unionByName(header_columns_df, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(expr(sort_key_sql), expr(column_sql))
        .groupBy("table_name")
        .agg(expr("sort_array(collect_list(struct(place, column))).column AS columns"))
        .selectExpr(
            "*", "md5(table_name) AS table_id", "md5(to_json(columns)) AS shape"
        )
    )


def _validate_lines(
    dumps: DumpText, spans_df: DataFrame, tables_df: DataFrame
) -> DataFrame:
    """Return each data line with its `shape` and schema-ordered `fields`, or a rejection `reason`."""
    mapped_spans_df = spans_df.join(tables_df, "table_name").selectExpr(
        "* EXCEPT (columns, header_columns)",
        "size(header_columns) AS width",
        "columns.type AS types",
        "transform(columns, c -> int(array_position(header_columns, c.name)) - 1) AS places",
    )
    fields_sql = f"transform(places, place -> nullif(get(written, place), {sql.literal(NULL_MARKER)}))"
    reason = when(size("written") != col("width"), "field_count").when(
        array_contains(zip_with("fields", "types", fits), False), "bad_value"
    )
    return (
        dumps.data_lines(broadcast_if_small(mapped_spans_df))
        .transform(with_costly_column, "written", split("line_text", "\t"))
        .withColumn("fields", expr(fields_sql))
        .withColumn("reason", reason)
        .withColumn("raw_line", expr(sql.when_not_null("reason", "line_text")))
        .withColumn("shape", expr("if(reason IS NULL, shape, NULL)"))
        .select(*REJECT_COLUMNS, "table_id", "fields", "shape")
    )


def _disambiguate_column_names(table: Row) -> dict[str, str]:
    """Map column names to types, adding a numeric suffix to names that collide ignoring case."""
    column_types = {}
    for position, (name, data_type) in enumerate(table.columns, start=1):
        has_collision = name.lower() in map(
            str.lower, [DUMP_ID_COLUMN, _TABLE_ID_COLUMN, *column_types]
        )
        column_types[f"{name}_{position}" if has_collision else name] = data_type
    return column_types


def _write_schema_group(
    warehouse: Warehouse, sorted_lines: str, schema: StructType, target: str, table: Row
) -> None:
    partition_path = f"{sorted_lines}/shape={table.shape}"
    if FilePath(warehouse.spark, partition_path).exists():
        value_columns = [
            cast_valid_field(col("fields")[i], data_type).alias(name)
            for i, (name, data_type) in enumerate(
                _disambiguate_column_names(table).items()
            )
        ]
        key_columns = col("table_id").alias(_TABLE_ID_COLUMN), col("dump_id").alias(
            DUMP_ID_COLUMN
        )
        typed_df = (
            warehouse.spark.read.schema(schema)
            .parquet(partition_path)
            .select(*key_columns, *value_columns)
        )
        typed_df.write.partitionBy(_TABLE_ID_COLUMN).parquet(f"{target}/{table.shape}")


def _publish(
    warehouse: Warehouse, target: str, dump_id_type: DataType, table: Row
) -> None:
    column_ddl = [
        f"{sql.identifier(name)} {dtype}"
        for name, dtype in _disambiguate_column_names(table).items()
    ]
    fields = [
        StructField(DUMP_ID_COLUMN, dump_id_type),
        *StructType.fromDDL(", ".join(column_ddl)),
    ]
    location = f"{target}/{table.shape}/{_TABLE_ID_COLUMN}={table.table_id}"
    warehouse.adopt(
        to_warehouse_table_name(table.table_name), location, StructType(fields)
    )


def _sizes(tables_df: DataFrame, line_counts_df: DataFrame, target: str) -> DataFrame:
    files_df = tables_df.sparkSession.read.load(
        target, "binaryFile", recursiveFileLookup=True
    )
    table_id = regexp_extract("path", rf"{_TABLE_ID_COLUMN}=(\w+)/[^/]+\z", 1).alias(
        "table_id"
    )
    total_bytes_df = files_df.groupBy(table_id).agg(expr("sum(length) AS total_bytes"))
    row_counts_df = line_counts_df.groupBy("table_name").agg(
        expr("sum(loaded_rows) AS row_count")
    )
    sizes_df = tables_df.join(total_bytes_df, "table_id", "left").join(
        row_counts_df, "table_name", "left"
    )
    return sizes_df.select("table_name", "row_count", "total_bytes").fillna(0)
