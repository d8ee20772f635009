"""Entry points that run the lineage reports on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.paths import transitive_closure
from martkit.plans.catalog import artifacts
from martkit.plans.catalog.queries import named_relations
from martkit.plans.lineage import analysis
from martkit.plans.lineage.columns import trace_columns
from martkit.plans.lineage.declared import lineage_edges
from martkit.plans.runs.events import read_valid_events
from martkit.plans.runs.history import get_runs_with_datasets
from martkit.sources.tables import read_source


def declared_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return a lineage edge from each of a model's input tables to its output table."""
    return lineage_edges(_read_model_nodes(spark, folder))


def reach(spark: SparkSession, folder: str, max_depth: int | None = None) -> DataFrame:
    """Return the transitive closure of the lineage graph, with the shortest distance per pair."""
    return transitive_closure(declared_edges(spark, folder), max_depth)


def build_order(spark: SparkSession, folder: str) -> DataFrame:
    """Group tables into topological build levels and identify those blocked by a cycle."""
    return analysis.compute_build_order(_read_model_nodes(spark, folder))


def critical_path(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each table's earliest finish time in a full build from measured run durations."""
    return analysis.compute_critical_path(
        _read_model_nodes(spark, folder), _read_runs(spark, folder)
    )


def cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of tables with circular dependencies."""
    return analysis.find_cycles(_read_model_nodes(spark, folder))


def independent_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components: table groups that can be migrated or rebuilt independently."""
    return analysis.find_connected_components(_read_model_nodes(spark, folder))


def importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank tables by how much of the warehouse depends on them."""
    return analysis.rank_tables_by_importance(_read_model_nodes(spark, folder))


def personal_data_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables that declared PII propagates to."""
    return analysis.trace_pii_propagation(_read_model_nodes(spark, folder))


def missing_table_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the downstream impact of each declared but missing table, and whom to notify."""
    return analysis.compute_missing_table_impact(
        _read_model_nodes(spark, folder), named_relations(spark, folder)
    )


def drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare declared lineage with the lineage observed in runs."""
    return analysis.drift(_read_model_nodes(spark, folder), _read_runs(spark, folder))


def column_sources(
    spark: SparkSession, folder: str, table: str = "model_artifacts"
) -> DataFrame:
    """Trace each model column in the artifacts back to its source columns."""
    manifests_df, catalogs_df = artifacts.read_parsed_artifacts(spark, folder, table)
    return trace_columns(
        artifacts.extract_manifest_nodes(manifests_df),
        artifacts.extract_catalog_columns(catalogs_df),
    )


def _read_model_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "model_nodes")


def _read_runs(spark: SparkSession, folder: str) -> DataFrame:
    return get_runs_with_datasets(read_valid_events(spark, folder))
