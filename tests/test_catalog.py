"""Tests for catalog ingestion, artifacts and generated docs. Malformed documents are synthetic."""

import json

import pytest
from pyspark.sql.functions import substring_index

from martkit.plans.catalog import artifacts, discovery, docs, ingest
from martkit.plans.catalog.ingest import ArtifactSettings
from martkit.plans.catalog.physical import DatabaseMetadata, scan_entities
from martkit.plans.flights import refresh
from martkit.sources.artifacts import CATALOGS, MANIFESTS, get_document_file_name
from martkit.sources.tables import read_source
from tests.compare import (
    assert_same_rows,
    sort_rows,
    to_local_path,
    collect_sorted_rows,
)
from tests.samples import CLEAN_FLIGHTS, node


def make_entity(schema, table, description=None, deleted=False, owner=None):
    fqn = f"demo_postgres.demo.{schema}.{table}"
    return (
        fqn,
        "demo",
        schema,
        table,
        "r",
        description,
        deleted,
        None,
        owner,
        None,
        None,
    )


def write_artifact(location, kind, project, text):
    (location / kind).mkdir(parents=True, exist_ok=True)
    (location / kind / get_document_file_name(project)).write_text(text)


def collect_by_table(df, *columns):
    return {row[0]: row[1:] for row in df.select("table_name", *columns).collect()}


@pytest.fixture
def stored_catalog(warehouse, frame):
    entities = [
        make_entity("bookings", "a", "stale", owner="ops"),
        make_entity("bookings", "b"),
        make_entity("bookings", "back", deleted=True),
        make_entity("other", "c"),
    ]
    return warehouse.replace(ingest.ENTITIES_TABLE, frame(entities, "catalog_entities"))


@pytest.fixture
def location(tmp_path):
    namespace = {"database": "demo", "schema": "bookings"}
    columns = {
        "x": {"description": "new x", "tags": ["pii"]},
        "y": {"description": "new y"},
    }
    source = {
        **namespace,
        "resource_type": "source",
        "name": "a",
        "description": "documented",
    }
    model = {
        **namespace,
        "resource_type": "model",
        "name": "unused",
        "alias": "d",
        "tags": ["gold"],
    }
    manifest = {
        "sources": {"s": {**source, "columns": columns}},
        "nodes": {
            "m": {**model, "depends_on": {"nodes": ["s", "s"]}, "meta": {"owner": "bi"}}
        },
    }
    artifact_dir = tmp_path / "artifacts"
    write_artifact(artifact_dir, MANIFESTS, "good", json.dumps(manifest, indent=1))
    write_artifact(artifact_dir, CATALOGS, "good", "{}")
    write_artifact(artifact_dir, MANIFESTS, "cut off", json.dumps(manifest)[:-1])
    return str(artifact_dir)


@pytest.mark.usefixtures("stored_catalog")
class TestSync:

    def test_ingest_replaces_only_own_project_tags_and_edges(
        self, warehouse, location, tmp_path
    ):
        def ingest_and_diff(dir_name, manifest=None):
            (tmp_path / dir_name).mkdir()
            if manifest is not None:
                (tmp_path / dir_name / "manifest.json").write_text(manifest)
            before_df = ingest.read_tags_and_edges(warehouse)
            ingest.ingest_artifacts(
                warehouse, ArtifactSettings(str(tmp_path / dir_name))
            )
            diff_df = ingest.diff_tags_and_edges(
                before_df, ingest.read_tags_and_edges(warehouse)
            )
            short_value = substring_index("value", ".", -1)
            return collect_sorted_rows(
                diff_df.select(short_value, "projects", "action")
            )

        ingest.ingest_artifacts(warehouse, ArtifactSettings(location))
        table = {
            "database": "demo",
            "schema": "bookings",
            "name": "d",
            "tags": ["gold", "new"],
        }
        manifest_b = json.dumps(
            {"sources": {"s": {"resource_type": "source", **table}}}
        )
        expected = [
            ("a", ["good"]),
            ("gold", ["b", "good"]),
            ("new", ["b"]),
            ("pii", ["good"]),
        ]
        assert ingest_and_diff("b", manifest_b) == [
            (*row, "added" if row[0] == "new" else "kept") for row in expected
        ]
        assert (
            ingest_and_diff("nothing")
            == ingest_and_diff("good", "{} junk")
            == [(*row, "kept") for row in expected]
        )
        assert ingest_and_diff("target", '{"metadata": {"project_name": "good"}}') == [
            ("a", [], "removed"),
            ("gold", ["b"], "kept"),
            ("new", ["b"], "kept"),
            ("pii", [], "removed"),
        ]

    def test_missing_artifact_directory_fails_stage(self, warehouse, tmp_path):
        settings = ArtifactSettings(str(tmp_path / "absent"))
        with pytest.raises(FileNotFoundError):
            ingest.sync_catalog(warehouse, artifact_settings=settings).raise_if_failed()


class TestOddScans:
    @pytest.fixture
    def scan(self, warehouse, frame):
        def ingest_and_collect(entities, schemas, relations, columns):
            warehouse.replace(
                ingest.ENTITIES_TABLE, frame(entities, "catalog_entities")
            )
            tables = [(oid, 1, name, "r", 0.0, None) for oid, name in relations]
            metadata = DatabaseMetadata(
                frame(schemas, "db_schemas"),
                frame(tables, "db_relations"),
                frame(
                    [(oid, 1, name, "text", None) for oid, name in columns],
                    "db_columns",
                ),
            )
            ingest.ingest_metadata(warehouse, metadata)
            fields = [
                "table_name",
                "action",
                "deleted",
                "owner_name",
                "column_list.column_name",
            ]
            return collect_sorted_rows(
                warehouse.read(ingest.ENTITIES_TABLE).select(*fields)
            )

        return ingest_and_collect

    def test_rows_with_null_keys_are_unmatched_but_preserved(self, scan):
        entities = [
            make_entity("bookings", "no id", deleted=None, owner="ops"),
            make_entity("bookings", "unsure", deleted=None),
            make_entity(None, "no schema"),
            (None, *make_entity("bookings", "no fqn")[1:]),
        ]
        relations = [(None, "no id"), (1, None), (2, "")]
        columns = [(None, "x"), (1, None)]
        assert scan(
            entities, [(1, "demo", "bookings")], relations, columns
        ) == sort_rows(
            [
                ("no id", "refreshed", False, "ops", []),
                ("unsure", "kept", True, None, None),
                ("no schema", "kept", False, None, None),
                ("no fqn", "vanished", True, None, None),
                (None, "added", False, None, [None]),
                ("", "added", False, None, []),
            ]
        )

    @pytest.mark.parametrize("listings", [1, 2])
    def test_duplicate_keys_are_not_deduplicated(self, scan, listings):
        entities = [
            make_entity("bookings", "a", owner="ops"),
            make_entity("bookings", "a", deleted=True, owner="bi"),
            *[make_entity("bookings", "gone")] * 2,
        ]
        schemas = [(1, "demo", "bookings"), (2, "demo", "bookings")][:listings]
        existing_rows = [
            ("a", "refreshed", False, "ops", ["x", "x"]),
            ("a", "restored", False, "bi", ["x", "x"]),
            ("gone", "vanished", True, None, None),
        ]
        added_row = ("b", "added", False, None, ["x", "x"])
        actual = scan(entities, schemas, [(1, "a"), (1, "a"), (1, "b")], [(1, "x")] * 2)
        assert actual == sort_rows([*existing_rows * 2 * listings, added_row])

    def test_empty_scan_preserves_catalog(self, scan):
        assert scan([make_entity("bookings", "a")], [], [], []) == [
            ("a", "kept", False, None, None)
        ]
        assert scan([], [], [], []) == []


def test_artifacts_parse_identically_from_files_and_table(spark, folder, tmp_path):
    for project, *texts in read_source(spark, folder, "model_artifacts").collect():
        for kind, text in zip((MANIFESTS, CATALOGS), texts):
            if text is not None:
                write_artifact(tmp_path, kind, project, text)
    manifests_df, catalogs_df = artifacts.read_parsed_artifacts(spark, folder)
    from_files_df = artifacts.extract_manifest_nodes(
        artifacts.read_manifests(spark, str(tmp_path))
    )
    assert_same_rows(from_files_df, artifacts.extract_manifest_nodes(manifests_df))
    from_files_df = artifacts.extract_catalog_columns(
        artifacts.read_catalogs(spark, str(tmp_path))
    )
    assert_same_rows(from_files_df, artifacts.extract_catalog_columns(catalogs_df))


def test_generated_docs_are_valid_json_and_overwrite_previous_output(
    spark, warehouse, awkward
):
    nodes_df = read_source(spark, awkward, "model_nodes")
    metadata = DatabaseMetadata.read(spark, awkward)
    docs.generate_docs(warehouse, nodes_df, metadata)
    nodes_df = nodes_df.filter("project_name != 'p'")
    docs_path = docs.generate_docs(warehouse, nodes_df, metadata)

    documents = [
        json.loads(file.read_text())
        for file in to_local_path(docs_path).glob("*/part-*")
    ]
    node_types = {
        (row.project_name, row.node_id): row.resource_type for row in nodes_df.collect()
    }
    projects = [document["metadata"]["project_name"] for document in documents]
    assert sorted(projects) == sorted({project for project, _ in node_types})
    for project, document in zip(projects, documents):
        assert {node_types[project, node_id] for node_id in document["nodes"]} <= {
            "model"
        }
        assert {node_types[project, node_id] for node_id in document["sources"]} <= {
            "source"
        }

    catalogs_df = artifacts.read_catalogs(
        spark, warehouse.folder(docs.GENERATED_DOCS).current()
    )
    assert_same_rows(
        artifacts.extract_catalog_columns(catalogs_df),
        docs.read_generated_docs(spark, docs_path),
    )


def test_search_matches_whole_words_case_insensitively(frame):
    names = ["РЕЙС_2", "рейсы_2", "рейс"]
    entities_df = frame(
        [make_entity("bookings", name, "Рейс") for name in names], "catalog_entities"
    )
    results_df = discovery.search(entities_df, ["Рейс", "2"])
    scores = {fqn.rpartition(".")[2]: score for fqn, score in results_df.collect()}
    assert scores == {"РЕЙС_2": 3 + 3 + 1, "рейсы_2": 3 + 1}
    with pytest.raises(ValueError, match="search term"):
        discovery.search(entities_df, ["flight.*"])
