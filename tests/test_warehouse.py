"""Tests for warehouse tables, scratch storage and database connections, focusing on failure handling."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from martkit import scratch
from martkit.sources.files import FilePath, VersionedFolder
from martkit.sources.tables import MissingColumnError, read_source
from martkit.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_sorted_rows


def make_failing_df(spark):
    return spark.range(10, numPartitions=2).selectExpr(
        "if(id < 9, id, raise_error('lost')) AS id"
    )


class TestTables:
    def test_missing_source_column_raises(self, spark, tmp_path):
        spark.range(1).toDF("flight_id").write.parquet(
            str(tmp_path / "flights.parquet")
        )
        with pytest.raises(MissingColumnError, match="route_no"):
            read_source(spark, str(tmp_path), "flights")

    def test_replace_can_read_from_target_table(self, spark, warehouse):
        original_df = warehouse.replace("tests.numbers", spark.range(2))
        warehouse.replace("tests.numbers", original_df.selectExpr("id + 10 AS id"))
        assert collect_sorted_rows(spark.table("tests.numbers")) == [(10,), (11,)]
        assert collect_sorted_rows(original_df) == [(0,), (1,)]

    def test_failed_replace_leaves_table_unchanged(self, spark, warehouse):
        warehouse.replace("tests.numbers", spark.range(2))
        with pytest.raises(PySparkException):
            warehouse.replace("tests.numbers", make_failing_df(spark))
        assert collect_sorted_rows(spark.table("tests.numbers")) == [(0,), (1,)]
        assert collect_sorted_rows(
            Warehouse(spark, warehouse.root).read("tests.numbers")
        ) == [(0,), (1,)]
        assert collect_sorted_rows(
            warehouse.replace("tests.numbers", spark.range(1))
        ) == [(0,)]

    def test_schema_can_change_between_versions(self, spark, warehouse):
        for columns in (["id"], ["id", "'x' AS added"], ["array(id) AS other"]):
            df = spark.range(1).selectExpr(*columns)
            warehouse.replace("tests.changing", df)
            assert_same_rows(spark.table("tests.changing"), df)

    def test_table_missing_from_catalog_can_be_read_and_registered(
        self, spark, warehouse
    ):
        warehouse.replace("forgotten.numbers", spark.range(1))
        spark.sql("DROP TABLE forgotten.numbers")
        reopened_warehouse = Warehouse(spark, warehouse.root)
        assert collect_sorted_rows(reopened_warehouse.read("forgotten.numbers")) == [
            (0,)
        ]
        assert not spark.catalog.tableExists("forgotten.numbers")
        reopened_warehouse.register("forgotten.numbers")
        assert collect_sorted_rows(spark.table("forgotten.numbers")) == [(0,)]
        with pytest.raises(LookupError):
            warehouse.read("forgotten.other")

    def test_append_does_not_modify_attached_files(self, spark, warehouse, tmp_path):
        spark.range(1).write.parquet(str(tmp_path / "given"))
        original_files = sorted((tmp_path / "given").iterdir())
        warehouse.attach("tests.attached", str(tmp_path / "given"), "id bigint")
        warehouse.append("tests.attached", spark.range(1, 2))
        assert collect_sorted_rows(
            warehouse.append("tests.attached", spark.range(2, 3))
        ) == [(0,), (1,), (2,)]
        assert sorted((tmp_path / "given").iterdir()) == original_files

    def test_refuses_to_overwrite_managed_table(self, spark, warehouse):
        spark.range(3).write.saveAsTable("default.managed")
        with pytest.raises(ValueError, match="managed"):
            warehouse.replace("default.managed", spark.range(1).toDF("other"))
        assert spark.table("default.managed").count() == 3

    def test_refuses_to_overwrite_tables_and_views_of_another_warehouse(
        self, spark, warehouse, tmp_path
    ):
        warehouse.replace("tests.numbers", spark.range(2))
        warehouse.publish_view("tests.seen", "SELECT * FROM tests.numbers")
        other_warehouse = Warehouse(spark, str(tmp_path / "other"))
        with pytest.raises(ValueError, match="someone else"):
            other_warehouse.replace("tests.numbers", spark.range(5))
        with pytest.raises(ValueError, match="someone else"):
            other_warehouse.publish_view("tests.seen", "SELECT 1")
        assert (
            spark.table("tests.numbers").count()
            == spark.table("tests.seen").count()
            == 2
        )

    def test_overwrites_selected_or_all_partitions(self, spark, warehouse, frame):
        def overwrite_partitions(data, partition_values=None):
            data = frame(data, "n int, key string")
            return collect_sorted_rows(
                warehouse.replace_partitions(
                    "tests.keyed", data, "key", partition_values
                )
            )

        assert (
            overwrite_partitions([])
            == collect_sorted_rows(warehouse.read("tests.keyed"))
            == []
        )
        overwrite_partitions([(1, "a"), (2, "b"), (3, "c")])
        assert overwrite_partitions([(4, "b"), (5, "d")], partition_values="bcd") == [
            (1, "a"),
            (4, "b"),
            (5, "d"),
        ]
        assert collect_sorted_rows(
            Warehouse(spark, warehouse.root).read("tests.keyed", "ac")
        ) == [(1,)]
        unpartitioned_df = warehouse.replace(
            "tests.keyed", spark.table("tests.keyed").filter("n = 4")
        )
        assert collect_sorted_rows(unpartitioned_df) == [(4, "b")]

    @pytest.mark.parametrize("name", ["numbers", "a.b.c", "a./b", "../a.b"])
    def test_rejects_malformed_table_names_and_path_traversal(
        self, spark, warehouse, name
    ):
        with pytest.raises(ValueError, match="schema.table"):
            warehouse.replace(name, spark.range(1))

    def test_retention_deletes_only_old_versions_from_current_run(
        self, spark, tmp_path
    ):
        def write_version(path):
            FilePath(spark, f"{path}/data").create("x")

        previous_run_version = VersionedFolder(spark, str(tmp_path)).replace(
            write_version
        )
        folder = VersionedFolder(spark, str(tmp_path))
        versions = [
            folder.replace(write_version) for _ in range(folder.OWN_VERSIONS_KEPT + 2)
        ]
        assert sorted(tmp_path.iterdir()) == [
            Path(path) for path in [previous_run_version, *versions[2:]]
        ]
        assert folder.current() == versions[-1]


class TestScratch:
    @staticmethod
    def session(master, conf):
        """Return a stub SparkSession with no checkpoint directory set."""
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    def test_uses_configured_checkpoint_dir(self):
        session = self.session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        assert scratch.get_scratch_root(session) == "hdfs:///shared"
        session.sparkContext.setCheckpointDir("file:/elsewhere/1")
        assert scratch.get_scratch_root(session) == "hdfs:///shared"
        session.sparkContext.setCheckpointDir("hdfs://node/shared/1")
        assert scratch.get_scratch_root(session) == "hdfs://node/shared/1"

    def test_cluster_requires_configured_checkpoint_dir(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_scratch_root(self.session("yarn", {}))

    def test_size_estimates_stay_bounded_across_iterations(self, spark):
        state_df = spark.range(2)
        for _ in range(7):
            state_df, _ = scratch.checkpoint_iteration(
                state_df.join(state_df, "id").join(state_df, "id")
            )
            assert (
                scratch.estimate_size_bytes(state_df) <= scratch.MAX_SIZE_ESTIMATE_BYTES
            )

    @pytest.mark.parametrize(("size", "is_hinted"), [(5, True), (500, False)])
    def test_broadcasts_only_small_dataframes(
        self, spark, monkeypatch, size, is_hinted
    ):
        monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", 100)
        df = scratch.broadcast_if_small(spark.range(size))
        assert (
            "broadcast" in df._jdf.queryExecution().analyzed().toString()
        ) == is_hinted
        assert df.count() == size
