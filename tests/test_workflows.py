import pytest

from kerbflow import cli
from kerbflow.adhoc import register_views
from kerbflow.errors import ConfigurationError
from kerbflow.jobs.changes.deletes import triple_prune
from kerbflow.jobs.quality.checks import check_foreign_key, check_range
from kerbflow.plans import central, nodes
from kerbflow.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import collect_sorted_rows, run_sql, sample_folder


def collect_row_counts(log_df):
    return {(row.stage, row.table_name): row.row_count for row in log_df.collect()}


def test_central_workflow_resumes_and_passes_integrity_checks(
    spark, warehouse, stopped_at
):
    sample_dir = sample_folder("sf0.001")
    with stopped_at("disposals/processing_plant"):
        central.core_end_to_end_run(spark, sample_dir, warehouse.folder)
    counts = collect_row_counts(
        central.core_end_to_end_run(spark, sample_dir, warehouse.folder)
    )

    assert (
        len(Warehouse(spark, f"{warehouse.folder}/load").table("client").labels()) == 1
    )
    accepted_count = (
        counts["collections", "collection_decision"]
        - counts["collections", "refused_collection"]
    )
    post_intake_count = counts["collections", "waste_collection"]
    assert post_intake_count == counts["load", "waste_collection"] + accepted_count
    assert counts["disposals", "disposal_decision"] == counts["load", "disposal"]
    assert (
        post_intake_count
        > counts["deletes", "waste_collection"]
        == counts["reports", "collection_details"]
    )
    stage_dirs = [
        f"{warehouse.folder}/{stage}" for stage in ("deletes", "disposals", "load")
    ]
    assert (
        check_foreign_key(spark, stage_dirs).isEmpty()
        and check_range(spark, stage_dirs).isEmpty()
    )


def test_node_workflow_runs_single_stage_then_all_stages_in_order(
    spark, inputs, warehouse
):
    folder = inputs(**generate_edge_case_tables(seed=7))
    partial_counts = collect_row_counts(
        nodes.node_end_to_end_run(spark, folder, warehouse.folder, only="aggregate")
    )
    assert {stage for stage, _ in partial_counts} == {"fragment", "aggregate"}

    counts = collect_row_counts(
        nodes.node_end_to_end_run(spark, folder, warehouse.folder)
    )
    assert list(dict.fromkeys(stage for stage, _ in counts)) == [
        s.name for s in nodes.STAGES
    ]
    _, [(distinct_count,)] = run_sql(
        "SELECT count(DISTINCT collection_id) FROM collection_fragment", folder
    )
    assert (
        counts["fragment", "collection_a"] + counts["fragment", "collection_b"]
        == distinct_count
    )

    def read_arrival_ids(stage, table_name="collection_fragment"):
        table = Warehouse(spark, f"{warehouse.folder}/{stage}").table(table_name)
        return set(collect_sorted_rows(table.read(), "arrival_no"))

    removed_ids = read_arrival_ids("fragment") - read_arrival_ids("recover")
    quarantined_ids = read_arrival_ids("harden", "collection_quarantine")
    evaluated_ids = read_arrival_ids("limits") | read_arrival_ids(
        "limits", "refused_pickup"
    )
    assert removed_ids and quarantined_ids and evaluated_ids
    assert evaluated_ids == read_arrival_ids("fragment") - removed_ids - quarantined_ids
    disposal_count = (
        counts["harden", "node_disposal"] + counts["harden", "disposal_quarantine"]
    )
    assert disposal_count == counts["recover", "node_disposal"]


def test_workflow_rejects_unknown_stage(spark, inputs):
    with pytest.raises(ConfigurationError, match="the stages are fragment, join"):
        nodes.node_end_to_end_run(spark, inputs(), only="typo")


def test_cli_reports_missing_table_without_traceback(spark, tmp_path, capsys):
    assert cli.main(["triple_prune", "--input", str(tmp_path)]) == 1
    assert "material_triple is not in" in capsys.readouterr().err


def test_sql_command_queries_tables_and_fragment_views(spark, warehouse):
    query = """
        SELECT (SELECT count(*) FROM collection_a) + (SELECT count(*) FROM collection_b) AS parts,
               (SELECT count(*) FROM collection_all) AS whole,
               (SELECT count(*) FROM collection_fragment) AS sent"""
    path_args = ["--input", sample_folder("sf0.001"), "--output", warehouse.folder]
    assert cli.main(["sql", query, *path_args]) == 0
    fragment_count, union_count, source_count = (
        warehouse.table("query_result").read().first()
    )
    assert fragment_count == union_count == source_count > 0


def test_registers_views_only_for_existing_tables(spark, warehouse):
    triple_prune(spark, sample_folder("sf0.001"), warehouse.folder)
    assert register_views(spark, warehouse.folder) == ["material_triple"]
