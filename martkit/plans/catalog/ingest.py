"""Daily catalog sync: ingest database metadata, then project artifacts.

The catalog is shared across projects: each tag and edge is stored with its owning project, and a
project's manifest replaces only that project's rows. A failed stage leaves the previous tables
readable, and runs are idempotent, including after a partial failure.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from martkit.functions.aggregates import sorted_set
from martkit.functions.scalars import array_or_empty
from martkit.operators.relational import literal_rows, union_all
from martkit.operators.skew import join_aggregate
from martkit.plans.catalog import artifacts
from martkit.plans.catalog.enrichment import (
    DEFAULT_TAG_CLASSIFICATION,
    apply_documentation,
    get_project_tags,
)
from martkit.plans.catalog.physical import (
    CURATED_FIELDS,
    DEFAULT_SERVICE,
    DatabaseMetadata,
    ScanSettings,
    merge_scan,
)
from martkit.plans.lineage.columns import trace_columns
from martkit.plans.lineage.declared import build_project_edges
from martkit.scratch import save_and_measure, scratch_table
from martkit.sources.files import FilePath
from martkit.sources.tables import SCHEMAS
from martkit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ENTITIES_TABLE = "data_catalog.entities"
TAGS_TABLE = "data_catalog.tags"
EDGES_TABLE = "data_catalog.lineage_edges"
COLUMN_LINEAGE_TABLE = "data_catalog.column_lineage"
ARTIFACT_QUARANTINE_TABLE = "quarantine.artifacts"

# Schemas used for catalog tables that have not been written yet.
_TABLE_SCHEMAS = {
    ENTITIES_TABLE: SCHEMAS["catalog_entities"],
    TAGS_TABLE: "fqn string, column_name string, tag string, project_name string",
    EDGES_TABLE: "upstream string, downstream string, project_name string",
    COLUMN_LINEAGE_TABLE: """fqn string, column_name string, source_fqn string, source_column string,
        outcome string, project_name string""",
}

MERGE_ACTIONS = ("added", "restored", "refreshed", "vanished", "kept")


@dataclass(frozen=True)
class ArtifactSettings:
    """Artifact location and ingestion options. Without `overwrite`, only blank fields are filled.

    `project` sets the project name for plain documents, and `columns` enables column lineage.
    """

    location: str
    classification: str = DEFAULT_TAG_CLASSIFICATION
    overwrite: bool = True
    service: str = DEFAULT_SERVICE
    project: str | None = None
    columns: bool = False


@dataclass(frozen=True)
class StageResult:
    """Result of a stage: `succeeded` with its counts, `failed` with its error, or `skipped`."""

    name: str
    status: str
    counts: Mapping[str, int] = field(default_factory=dict)
    error: Exception | None = None


@dataclass(frozen=True)
class RunReport:
    """Stage results of a run, in execution order."""

    stages: tuple[StageResult, ...]

    @property
    def exit_status(self) -> int:
        return int(any(stage.error is not None for stage in self.stages))

    def raise_if_failed(self) -> None:
        for stage in self.stages:
            if stage.error is not None:
                raise stage.error


def sync_catalog(
    warehouse: Warehouse,
    metadata: DatabaseMetadata | None = None,
    scan_settings: ScanSettings = ScanSettings(),
    artifact_settings: ArtifactSettings | None = None,
) -> RunReport:
    """Run each stage whose input is provided. Artifacts are skipped if the metadata stage fails."""
    stages: dict[str, Callable[[], Mapping[str, int]]] = {}
    if metadata is not None:
        stages["metadata"] = lambda: ingest_metadata(warehouse, metadata, scan_settings)
    if artifact_settings is not None:
        stages["artifacts"] = lambda: ingest_artifacts(warehouse, artifact_settings)
    return run_stages(stages)


def run_stages(stages: Mapping[str, Callable[[], Mapping[str, int]]]) -> RunReport:
    """Run named stages in order, skipping the remaining stages after a failure."""
    results: list[StageResult] = []
    for name, stage_fn in stages.items():
        has_failed = any(result.error is not None for result in results)
        results.append(
            StageResult(name, "skipped") if has_failed else _run_stage(name, stage_fn)
        )
        log.info("stage %s %s %s", name, results[-1].status, dict(results[-1].counts))
    return RunReport(tuple(results))


def ingest_metadata(
    warehouse: Warehouse,
    metadata: DatabaseMetadata,
    settings: ScanSettings = ScanSettings(),
) -> dict[str, int]:
    """Merge a metadata scan into the entities table and return row counts by merge action."""
    merged_df = merge_scan(
        read_catalog_table(warehouse, ENTITIES_TABLE), metadata, settings
    )
    action_metrics = {
        action: f"count_if(action = '{action}')" for action in MERGE_ACTIONS
    }
    return warehouse.replace_and_measure(ENTITIES_TABLE, merged_df, **action_metrics)


def ingest_artifacts(
    warehouse: Warehouse, settings: ArtifactSettings
) -> dict[str, int]:
    """Update entity documentation, tags and lineage from artifact files.

    A readable manifest replaces all of its project's rows, even if it is empty. Projects with a
    missing or malformed artifact are recorded in the quarantine table and do not fail the run.
    """
    spark = warehouse.spark
    location = settings.location
    if not FilePath(spark, location).exists():
        raise FileNotFoundError(f"there is no artifact folder at {location}")
    manifests_df = artifacts.read_manifests(spark, location, settings.project)
    entries_df, metrics = save_and_measure(
        artifacts.extract_manifest_entries(manifests_df, settings.service),
        scratch_table,
        readable="count_if(state = 'ok')",
    )
    catalogs_df = artifacts.read_catalogs(spark, location, settings.project)
    outputs = {
        ARTIFACT_QUARANTINE_TABLE: _find_unreadable_artifacts(entries_df, catalogs_df)
    }
    if metrics["readable"]:
        updates = {
            TAGS_TABLE: get_project_tags(entries_df, settings.classification),
            EDGES_TABLE: build_project_edges(entries_df, within_project=True),
        }
        if settings.columns:
            lineage_df = trace_columns(
                entries_df,
                artifacts.extract_catalog_columns(catalogs_df, settings.service),
            )
            models_df = entries_df.filter("resource_type = 'model'").select(
                "fqn", "project_name"
            )
            updates[COLUMN_LINEAGE_TABLE] = lineage_df.join(models_df, "fqn")
        outputs |= _replace_project_rows(
            warehouse, entries_df.filter("state = 'ok'"), updates
        )
        entities_df = read_catalog_table(warehouse, ENTITIES_TABLE)
        outputs[ENTITIES_TABLE] = apply_documentation(
            entities_df, entries_df, settings.overwrite
        )
    else:
        log.warning(
            "there is no readable manifest at %s; the catalog stays as it is", location
        )
    counts = warehouse.replace_all(outputs)
    if unreadable_count := counts[ARTIFACT_QUARANTINE_TABLE]:
        log.warning(
            "unreadable artifacts in %d projects: see %s",
            unreadable_count,
            ARTIFACT_QUARANTINE_TABLE,
        )
    return counts


def ingest_nodes(
    warehouse: Warehouse,
    nodes_df: DataFrame,
    classification: str = DEFAULT_TAG_CLASSIFICATION,
) -> dict[str, int]:
    """Update tags and edges for projects that provide typed node rows instead of artifact files."""
    updates = {
        TAGS_TABLE: get_project_tags(nodes_df, classification),
        EDGES_TABLE: build_project_edges(nodes_df),
    }
    return warehouse.replace_all(_replace_project_rows(warehouse, nodes_df, updates))


def read_catalog_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a catalog table, or return an empty DataFrame if it has not been written yet."""
    if warehouse.location(table) is None:
        return literal_rows(warehouse.spark, [], _TABLE_SCHEMAS[table]).limit(0)
    return warehouse.read(table)


def read_tags_and_edges(warehouse: Warehouse) -> DataFrame:
    """Read all tags and edges as rows of `kind`, `fqn`, `column_name`, `value` and `project_name`."""
    tags_df = read_catalog_table(warehouse, TAGS_TABLE).withColumnRenamed(
        "tag", "value"
    )
    edges_df = read_catalog_table(warehouse, EDGES_TABLE).withColumnsRenamed(
        {"downstream": "fqn", "upstream": "value"}
    )
    dfs_by_kind = {"tag": tags_df, "edge": edges_df}
    return union_all(
        df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items()
    )


def diff_tags_and_edges(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two `read_tags_and_edges` snapshots, giving each row's `action` and final `projects`."""
    combined_df = union_all(
        [before_df.drop("project_name").withColumn("was_held", lit(True)), after_df]
    )
    action_sql = """CASE
        WHEN count(project_name) = 0 THEN 'removed'
        WHEN count(was_held) = 0 THEN 'added'
        ELSE 'kept' END AS action"""
    grouped = combined_df.groupBy("kind", "fqn", "column_name", "value")
    return grouped.agg(sorted_set("project_name").alias("projects"), expr(action_sql))


def build_catalog_overview(warehouse: Warehouse) -> DataFrame:
    """Return the stored entities with their table-level `tags` and direct `upstream` tables."""
    table_tags_df = read_catalog_table(warehouse, TAGS_TABLE).filter(
        "column_name IS NULL"
    )
    tags_df = table_tags_df.groupBy("fqn").agg(sorted_set("tag").alias("tags"))
    incoming_edges_df = read_catalog_table(warehouse, EDGES_TABLE).withColumnRenamed(
        "downstream", "fqn"
    )
    upstream_df = incoming_edges_df.groupBy("fqn").agg(
        sorted_set("upstream").alias("upstream")
    )
    return (
        read_catalog_table(warehouse, ENTITIES_TABLE)
        .join(tags_df, "fqn", "left")
        .join(upstream_df, "fqn", "left")
        .withColumns(
            {"tags": array_or_empty("tags"), "upstream": array_or_empty("upstream")}
        )
    )


def get_entity_documentation(warehouse: Warehouse) -> DataFrame:
    """Return the columns of `build_catalog_overview` that are populated from artifacts."""
    output_cols = ["fqn", "description", *CURATED_FIELDS, "tags", "upstream"]
    return build_catalog_overview(warehouse).select(*output_cols)


def summarize_entities(warehouse: Warehouse) -> DataFrame:
    """Return a summary of `build_catalog_overview`, with counts instead of arrays."""
    return build_catalog_overview(warehouse).selectExpr(
        "fqn",
        "deleted",
        "description",
        "owner_name",
        "coalesce(array_size(column_list), 0) AS column_count",
        "size(upstream) AS upstream_count",
    )


def _replace_project_rows(
    warehouse: Warehouse, nodes_df: DataFrame, updates: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return each table with the rows of the projects in `nodes_df` replaced by its `updates`."""
    projects_df = nodes_df.select("project_name").distinct()
    return {
        table: update_df.distinct().unionByName(
            join_aggregate(
                read_catalog_table(warehouse, table),
                projects_df,
                "project_name",
                "left_anti",
            )
        )
        for table, update_df in updates.items()
    }


def _find_unreadable_artifacts(
    manifests_df: DataFrame, catalogs_df: DataFrame
) -> DataFrame:
    manifest_states_df = manifests_df.selectExpr(
        "project_name", "state AS manifest_state"
    ).distinct()
    catalog_states_df = catalogs_df.selectExpr("project_name", "state AS catalog_state")
    states_df = manifest_states_df.join(
        catalog_states_df, "project_name", "full"
    ).fillna("missing")
    return states_df.filter("manifest_state != 'ok' OR catalog_state != 'ok'")


def _run_stage(name: str, stage_fn: Callable[[], Mapping[str, int]]) -> StageResult:
    try:
        return StageResult(name, "succeeded", stage_fn())
    except Exception as error:
        log.exception("stage %s failed", name)
        return StageResult(name, "failed", error=error)
