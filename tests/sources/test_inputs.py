from types import SimpleNamespace

import pytest

from kerbflow.errors import ConfigurationError, MissingTableError, SchemaMismatchError
from kerbflow.jobs.reports.core import core_report_run
from kerbflow.sources import filesystem
from kerbflow.sources.scratch import scratch_folder, snapshot, temporary_snapshots
from kerbflow.sources.tables import read_table
from kerbflow.sources.warehouse import run_concurrently
from tests.support import get_physical_plan, collect_sorted_rows


def fake_cluster_session(settings):
    """Return a stub SparkSession that appears to run on a YARN cluster."""
    context = SimpleNamespace(
        master="yarn", applicationId="app1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_reads_table_from_first_folder_containing_it(spark, inputs, warehouse):
    folder = inputs(material_triple=[{"s": "old"}], client=[{"client_id": 5}])
    updated_df = read_table(spark, folder, "material_triple").replace("old", "new")
    warehouse.table("material_triple").replace(updated_df)
    folders = [warehouse.folder, folder]
    assert collect_sorted_rows(read_table(spark, folders, "material_triple"), "s") == [
        ("new",)
    ]
    assert collect_sorted_rows(read_table(spark, folders, "client"), "client_id") == [
        (5,)
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="client"):
        read_table(spark, tmp_path, "client")


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    spark.sql("SELECT 1 AS s, 'isA' AS p").write.parquet(
        f"{tmp_path}/material_triple.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="s should be string but is int; o .* missing"
    ):
        read_table(spark, tmp_path, "material_triple")


def test_missing_column_fails_before_any_report_is_written(
    spark, inputs, warehouse, tmp_path
):
    folder = inputs(waste_collection=[{"weight": 5}])
    renamed_df = read_table(spark, folder, "waste_collection").withColumnRenamed(
        "weight", "kg"
    )
    renamed_df.write.parquet(f"{tmp_path}/renamed/waste_collection.parquet")
    with pytest.raises(SchemaMismatchError, match="weight .* missing"):
        core_report_run(spark, [tmp_path / "renamed", folder], warehouse.folder)
    assert warehouse.table_names() == []


def test_snapshot_truncates_lineage(spark):
    snapshot_df = snapshot(spark.range(5).distinct())
    assert snapshot_df.count() == 5
    assert "Aggregate" not in get_physical_plan(snapshot_df)


def test_only_snapshots_created_inside_context_manager_are_removed(spark):
    outer_df = snapshot(spark.range(1))
    with temporary_snapshots(spark):
        temp_dfs = [
            snapshot(outer_df),
            *run_concurrently(spark, [lambda: snapshot(outer_df)]),
        ]
    files_exist = [
        filesystem.exists(spark, df.inputFiles()[0]) for df in (outer_df, *temp_dfs)
    ]
    assert files_exist == [True, False, False]


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "x").startswith("hdfs:///shared/kerbflow-app1/x-")
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch_folder(fake_cluster_session({}), "x")
