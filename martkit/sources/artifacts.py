"""Read and write model artifacts: the manifest and catalog JSON documents of a model project.

The manifest lists the project's declared resources; the catalog lists the actual columns of its
tables. An artifact location stores them as `manifests/<project>.json` and
`catalogs/<project>.json` with percent-encoded project names or, for a single project, as
top-level `manifest.json` and `catalog.json` files.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructType

from martkit.operators.checks import Check
from martkit.operators.relational import literal_rows, with_costly_column
from martkit.sources.files import FilePath

MANIFESTS = "manifests"
CATALOGS = "catalogs"
DEFAULT_FILE_NAMES = {MANIFESTS: "manifest.json", CATALOGS: "catalog.json"}

# A document is either `<project>.json`, optionally prefixed with `project=`, or the single file in
# a `project=<project>` partition directory. Spark writes an empty name as the default partition.
_PROJECT_FOLDER_PATTERN = r"/project=(?:__HIVE_DEFAULT_PARTITION__|([^/]*))/[^/]+$"
_PROJECT_FILE_PATTERN = r"/(?:project=)?([^/]*)\.json$"


@dataclass(frozen=True)
class Model:
    """A relation declared by a project. `stored_as` is its materialization: source, view or table."""

    schema: str
    name: str
    stored_as: str
    description: str
    column_docs: Mapping[str, str] = field(default_factory=dict)
    reads: Sequence["Model"] = ()
    meta: Mapping[str, Any] = field(default_factory=dict)

    @property
    def table(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def resource_type(self) -> str:
        return "source" if self.stored_as == "source" else "model"

    def node_id(self, project: str) -> str:
        return f"{self.resource_type}.{project}.{self.name}"


def get_document_file_name(project: str) -> str:
    """Return the percent-encoded file name for a project's document."""
    name = f"{quote(project, safe='')}.json"
    # Spark skips files whose names start with a dot or an underscore.
    return f"project={name}" if name[0] in "._" else name


def read_documents(
    spark: SparkSession, directory: str, by_line: bool = False
) -> DataFrame:
    """Read `project_name` and `document` for each non-empty file, or each line if `by_line` is set.

    Return an empty DataFrame if the directory does not exist.
    """
    if not FilePath(spark, directory).exists():
        return literal_rows(spark, [], "project_name string, document string")
    raw_df = spark.read.text(directory, wholetext=not by_line, recursiveFileLookup=True)
    path = _percent_decode(col("_metadata.file_path"))
    candidates = [
        when(path.rlike(pattern), regexp_extract(path, pattern, 1))
        for pattern in (_PROJECT_FOLDER_PATTERN, _PROJECT_FILE_PATTERN)
    ]
    df = with_costly_column(
        raw_df, "project_name", _percent_decode(coalesce(*candidates))
    )
    return df.filter("project_name IS NOT NULL").selectExpr(
        "project_name", "value AS document"
    )


def read_artifacts(
    spark: SparkSession, location: str, kind: str, project: str | None = None
) -> DataFrame:
    """Read `project_name` and `document` for all `MANIFESTS` or `CATALOGS` at a location.

    A top-level document is assigned to `project`, falling back to the project name in the
    top-level manifest's metadata and then to the directory name.
    """
    documents_df = read_documents(spark, f"{location}/{kind}")
    default_path = f"{location}/{DEFAULT_FILE_NAMES[kind]}"
    if not FilePath(spark, default_path).exists():
        return documents_df
    name_col = lit(project or _infer_project_name(spark, location))
    return documents_df.union(
        spark.read.text(default_path, wholetext=True).select(name_col, "value")
    )


def write_project_artifacts(
    spark: SparkSession,
    location: str,
    project: str,
    database: str,
    models: Sequence[Model],
    checks: Sequence[Check],
    schemas: Mapping[str, StructType],
    queries: Mapping[str, str],
) -> None:
    """Write `manifest.json` and `catalog.json` for a project declared in code.

    `schemas` holds the schemas of the built relations and `queries` their SQL, keyed by model name.
    """
    manifest = {"metadata": {"project_name": project}, "nodes": {}, "sources": {}}
    catalog = {"metadata": {"project_name": project}, "nodes": {}, "sources": {}}
    for model in models:
        section = "sources" if model.resource_type == "source" else "nodes"
        node_id = model.node_id(project)
        manifest[section][node_id] = _manifest_node(model, project, database)
        manifest[section][node_id]["compiled_code"] = queries.get(model.name)
        if model.name in schemas:
            catalog[section][node_id] = _catalog_node(
                model, database, schemas[model.name]
            )
    node_ids_by_name = {model.name: model.node_id(project) for model in models}
    for check in checks:
        test_name = f"{check.kind}_{check.relation}_{check.column}"
        manifest["nodes"][f"test.{project}.{test_name}"] = {
            "resource_type": "test",
            "name": test_name,
            "depends_on": {"nodes": [node_ids_by_name[check.relation]]},
        }
    for kind, document in ((MANIFESTS, manifest), (CATALOGS, catalog)):
        FilePath(spark, f"{location}/{DEFAULT_FILE_NAMES[kind]}").create(
            json.dumps(document, indent=2)
        )


def _infer_project_name(spark: SparkSession, location: str) -> str:
    manifest_path = f"{location}/{DEFAULT_FILE_NAMES[MANIFESTS]}"
    project_name = None
    if FilePath(spark, manifest_path).exists():
        name_col = get_json_object("value", "$.metadata.project_name")
        project_name = (
            spark.read.text(manifest_path, wholetext=True)
            .agg(F.max(name_col))
            .first()[0]
        )
    return project_name or FilePath(spark, location).qualified().rpartition("/")[2]


def _manifest_node(model: Model, project: str, database: str) -> dict[str, Any]:
    return {
        "resource_type": model.resource_type,
        "database": database,
        "schema": model.schema,
        "name": model.name,
        "description": model.description,
        "meta": dict(model.meta),
        "columns": {
            name: {"name": name, "description": doc}
            for name, doc in model.column_docs.items()
        },
        "depends_on": {
            "nodes": [upstream.node_id(project) for upstream in model.reads]
        },
    }


def _catalog_node(model: Model, database: str, schema: StructType) -> dict[str, Any]:
    return {
        "metadata": {
            "type": "VIEW" if model.stored_as == "view" else "BASE TABLE",
            "database": database,
            "schema": model.schema,
            "name": model.name,
        },
        "columns": {
            column.name: {
                "name": column.name,
                "type": column.dataType.simpleString(),
                "index": i,
            }
            for i, column in enumerate(schema, start=1)
        },
    }


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs. Undecodable text is returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
