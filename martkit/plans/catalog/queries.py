"""Entry points that run catalog jobs and reports on a folder of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.relational import repartition_if_small
from martkit.plans.catalog import (
    artifacts,
    audits,
    discovery,
    docs,
    enrichment,
    ingest,
    storage,
)
from martkit.plans.catalog.morning import build_column_overview, run_daily_pipeline
from martkit.plans.catalog.physical import (
    TABLE,
    DatabaseMetadata,
    ScanSettings,
    with_namespace,
)
from martkit.plans.runs.events import read_valid_events
from martkit.sources.tables import read_source
from martkit.sources.warehouse import Warehouse


def run_catalog_scan(
    spark: SparkSession, folder: str, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Ingest database metadata into a catalog seeded from the folder and return its entities."""
    warehouse = create_seeded_warehouse(spark, folder)
    ingest.sync_catalog(
        warehouse, DatabaseMetadata.read(spark, folder), settings
    ).raise_if_failed()
    return warehouse.read(ingest.ENTITIES_TABLE)


def get_artifact_states(spark: SparkSession, folder: str) -> DataFrame:
    """Report which projects have missing or malformed artifacts, or declare unbuilt tables."""
    return artifacts.validate_artifacts(*artifacts.read_parsed_artifacts(spark, folder))


def generate_and_read_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Write each project's catalog document and read the contents back."""
    metadata = DatabaseMetadata.read(spark, folder)
    docs_path = docs.generate_docs(
        Warehouse.scratch(spark), _read_nodes(spark, folder), metadata
    )
    return docs.read_generated_docs(spark, docs_path).drop("fqn")


def preview_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Preview catalog descriptions when documentation overwrites them or only fills blanks."""
    return enrichment.preview_descriptions(
        _read_entities(spark, folder), _read_nodes(spark, folder)
    )


def get_declared_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tags of models, sources and their columns under a single classification."""
    return enrichment.get_entity_tags(_read_nodes(spark, folder))


def get_declared_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's owner, PII flag and refresh schedule."""
    return enrichment.resolve_ownership(
        _read_entities(spark, folder), _read_nodes(spark, folder)
    )


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return physical and documented columns side by side."""
    return enrichment.build_data_dictionary(
        _read_entities(spark, folder), _read_nodes(spark, folder)
    )


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns that have changed since each table was last scanned."""
    return audits.detect_schema_drift(
        _read_entities(spark, folder), DatabaseMetadata.read(spark, folder)
    )


def rename_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return tables that were probably renamed rather than dropped."""
    return audits.find_rename_candidates(
        _read_entities(spark, folder), DatabaseMetadata.read(spark, folder)
    )


def documentation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return description and ownership coverage per schema."""
    return audits.compute_documentation_coverage(_read_entities(spark, folder))


def check_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each project's models and sources that have no data quality check."""
    return audits.compute_test_coverage(_read_nodes(spark, folder))


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count referential integrity violations across the metadata tables."""
    return audits.check_referential_integrity(
        DatabaseMetadata.read(spark, folder),
        _read_relation_files(spark, folder),
        _read_nodes(spark, folder),
        _read_entities(spark, folder),
    )


def search_by_keywords(
    spark: SparkSession, folder: str, terms: Sequence[str] = ("flight", "delay")
) -> DataFrame:
    """Return entities that match all `terms`, scored by which fields match."""
    return discovery.search(repartition_if_small(_read_entities(spark, folder)), terms)


def similar_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return tables that have a near-duplicate anywhere in the catalog."""
    return discovery.find_similar_tables(_read_entities(spark, folder))


def largest_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest user tables in each database."""
    return storage.get_largest_tables(
        named_relations(spark, folder), _read_relation_files(spark, folder)
    )


def compute_storage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return total bytes and file counts by schema, by database and overall."""
    return storage.storage_rollup(
        named_relations(spark, folder), _read_relation_files(spark, folder)
    )


def find_unused_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return scanned tables that no model or run reads, with their storage size."""
    tables_df = DatabaseMetadata.read(spark, folder).scanned_relations(
        ScanSettings(kinds=[TABLE])
    )
    events_df = read_valid_events(spark, folder)
    return storage.unused_tables(
        tables_df,
        _read_relation_files(spark, folder),
        _read_nodes(spark, folder),
        events_df,
    )


def named_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all relations in known schemas, with their database, schema and `fqn`."""
    schemas_df = read_source(spark, folder, "db_schemas")
    return with_namespace(read_source(spark, folder, "db_relations"), schemas_df)


def create_seeded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a scratch warehouse whose catalog is seeded from the folder's `catalog_entities`."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach_source(ingest.ENTITIES_TABLE, folder, "catalog_entities")
    return warehouse


def _read_entities(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "catalog_entities")


def _read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "model_nodes")


def _read_relation_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "relation_files")
