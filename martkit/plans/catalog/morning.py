"""End-to-end daily pipeline: build and test the flight models, then update the catalog."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, get, lit

from martkit.functions.aggregates import sorted_set
from martkit.functions.scalars import array_or_empty
from martkit.operators.relational import literal_rows
from martkit.plans.catalog import ingest
from martkit.plans.catalog.physical import TABLE, VIEW, DatabaseMetadata, ScanSettings
from martkit.plans.flights import refresh
from martkit.plans.flights.project import DATABASE, MODELS
from martkit.sources.tables import SCHEMAS
from martkit.sources.warehouse import Warehouse


def run_daily_pipeline(
    warehouse: Warehouse,
    refreshed_at: datetime | None = None,
    time_zone: str = "UTC",
    database: str = DATABASE,
) -> ingest.RunReport:
    """Refresh the models, scan the published relations, and ingest the generated artifacts.

    Failed data quality checks do not stop the run, but a failed stage does. Other projects' catalog
    entries are left unchanged, and an interrupted run is safe to retry.
    """

    def refresh_models() -> dict[str, int]:
        report_df = refresh.refresh(
            warehouse, refreshed_at=refreshed_at, zone=time_zone, database=database
        )
        return {"failed_checks": report_df.filter("NOT passed").count()}

    def scan_metadata() -> dict[str, int]:
        # The scan covers only three relations, so other entities must not be marked as deleted.
        settings = ScanSettings(mark_deleted=False)
        return ingest.ingest_metadata(
            warehouse, read_published_metadata(warehouse, database), settings
        )

    def load_artifacts() -> dict[str, int]:
        artifacts_path = warehouse.folder(refresh.ARTIFACTS).current()
        return ingest.ingest_artifacts(
            warehouse, ingest.ArtifactSettings(artifacts_path, columns=True)
        )

    return ingest.run_stages(
        {
            "refresh": refresh_models,
            "metadata": scan_metadata,
            "artifacts": load_artifacts,
        }
    )


def read_published_metadata(
    warehouse: Warehouse, database: str = DATABASE
) -> DatabaseMetadata:
    """Read metadata for the flight project's three relations from the Spark session catalog."""
    catalog = warehouse.spark.catalog
    schemas = []
    relations = []
    columns = []
    for model_id, model in enumerate(MODELS):
        name = warehouse.sql_name(model.table)
        kind = VIEW if catalog.getTable(name).tableType == "VIEW" else TABLE
        schemas.append((model_id, database, model.schema))
        relations.append((model_id, model_id, model.name, kind, -1.0, None))
        data_cols = [
            column for column in catalog.listColumns(name) if not column.isPartition
        ]
        columns += [
            (model_id, i, c.name, c.dataType, c.description)
            for i, c in enumerate(data_cols, 1)
        ]
    rows_by_table = {
        "db_schemas": schemas,
        "db_relations": relations,
        "db_columns": columns,
    }
    return DatabaseMetadata(
        *(
            literal_rows(warehouse.spark, rows, SCHEMAS[name])
            for name, rows in rows_by_table.items()
        )
    )


def build_column_overview(warehouse: Warehouse, database: str = DATABASE) -> DataFrame:
    """Return each catalog column with its owner, upstream table, source columns and check failures."""
    lineage_df = warehouse.read(ingest.COLUMN_LINEAGE_TABLE).filter(
        "outcome = 'traced'"
    )
    sources_df = lineage_df.groupBy("fqn", "column_name").agg(
        sorted_set("source_column").alias("sources")
    )
    schema_by_model = create_map(
        *(lit(value) for m in MODELS for value in (m.name, m.schema))
    )
    table_key_cols = {
        "database_name": lit(database),
        "schema_name": schema_by_model[col("relation")],
        "table_name": col("relation"),
    }
    checks_df = warehouse.read(refresh.CHECK_RESULTS_TABLE).withColumns(table_key_cols)
    failures_df = checks_df.groupBy(*table_key_cols, "column_name").agg(
        expr("sum(failures) AS failures")
    )
    return (
        ingest.build_catalog_overview(warehouse)
        .selectExpr("* EXCEPT (description)", "inline(column_list)")
        .join(sources_df, ["fqn", "column_name"], "left")
        .join(failures_df, [*table_key_cols, "column_name"], "left")
        .select(
            "fqn",
            "kind",
            "column_name",
            "ordinal",
            get("upstream", 0).alias("upstream"),
            "owner_name",
            array_or_empty("sources").alias("source_columns"),
            "failures",
        )
    )
