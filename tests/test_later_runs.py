"""Check that incremental runs into one output folder match a full run or fail with a clear error."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from shutil import copyfile

import pytest

from kerbflow.catalog import discover_jobs, get_equivalent_sql
from kerbflow.errors import ConfigurationError
from kerbflow.jobs.audit.trail import disposal_audit_trail
from kerbflow.jobs.changes.inserts import collection_insert_ignore
from kerbflow.jobs.changes.merges import collection_merge
from kerbflow.jobs.limits.plants import plant_capacity_remaining
from kerbflow.jobs.limits.vehicle import collection_intake
from kerbflow.jobs.quality.reconcile import orphan_recovery
from kerbflow.jobs.reports.core import plant_processing_summary
from kerbflow.plans.central import core_end_to_end_run
from kerbflow.plans.nodes import node_end_to_end_run
from kerbflow.sources.tables import get_or_seed_table
from kerbflow.streaming.gates import stream_business_limit_gate
from kerbflow.streaming.totals import stream_city_daily_totals
from tests.awkward import generate_edge_case_tables
from tests.support import (
    DAY,
    assert_matches_sql,
    records,
    collect_sorted_rows,
    write_tables,
)

# Source tables for each streaming job, mapped to their ordering columns.
FEEDS = {
    "stream_vehicle_capacity_gate": {"collection_change": "change_id"},
    "stream_business_limit_gate": {"collection_fragment": "arrival_no"},
    "stream_plant_capacity": {"disposal": "disposal_id"},
    "stream_city_daily_totals": {"waste_collection": "collection_id"},
    "stream_audit": {"disposal_log": "log_id"},
    "stream_collection_merge": {"collection_change": "change_id"},
    "stream_fragment_routing": {"collection_fragment": "arrival_no"},
    "stream_pair_matching": {
        "collection_fragment": "arrival_no",
        "disposal_log": "log_id",
    },
}
COLLECTION_DEFAULTS = {
    "collector_id": 1,
    "client_id": 1,
    "type_id": 1,
    "date_collected": DAY,
}


def overwrite(target_dir, source_dir, *tables):
    for name in tables:
        copyfile(
            Path(source_dir, f"{name}.parquet"), Path(target_dir, f"{name}.parquet")
        )


def run_on_growing_feed(spark, name, place):
    job = discover_jobs()[name]
    tables = generate_edge_case_tables(seed=8)
    full_dir = write_tables(place / "whole", **tables)
    for table, key in FEEDS[name].items():
        keys = sorted({row[key] for row in tables[table]})
        tables[table] = [
            row for row in tables[table] if row[key] < keys[len(keys) // 2]
        ]
    incremental_dir = write_tables(place / "growing", **tables)
    job(spark, incremental_dir, str(place / "output"), batches=1)
    overwrite(incremental_dir, full_dir, *FEEDS[name])
    result_df = job(spark, incremental_dir, str(place / "output"), batches=1)
    assert_matches_sql(result_df, get_equivalent_sql(job), full_dir)


@pytest.fixture(scope="module")
def grown_runs(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                run_on_growing_feed, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in FEEDS
        }


def test_stream_rejects_modified_and_out_of_order_rows(spark, inputs, warehouse):
    def run_stream(*pickups):
        folder = inputs(collection_fragment=records("arrival_no weight_kg", *pickups))
        return stream_business_limit_gate(spark, folder, warehouse.folder, batches=1)

    run_stream((1, 10), (5, 10))
    with pytest.raises(
        ConfigurationError, match="arrival_no 5 was delivered with other values"
    ):
        run_stream((1, 10), (5, 11))
    with pytest.raises(ConfigurationError, match="arrival_no 3 comes after later ones"):
        run_stream((1, 10), (3, 10), (5, 10))


def test_stream_rejects_changed_static_table(spark, inputs, warehouse):
    folder = inputs()
    stream_city_daily_totals(spark, folder, warehouse.folder, batches=1)
    overwrite(folder, inputs(client=[{"city": "Ashby"}]), "client")
    with pytest.raises(ConfigurationError, match="table client has changed"):
        stream_city_daily_totals(spark, folder, warehouse.folder, batches=1)


@pytest.mark.parametrize(
    "run, stage", [(core_end_to_end_run, "load"), (node_end_to_end_run, "audit")]
)
def test_workflow_rejects_changed_input_on_resume(spark, inputs, warehouse, run, stage):
    folder = inputs()
    run(spark, folder, warehouse.folder, only=stage)
    overwrite(folder, inputs(collector=[{"collector_id": 3}]), "collector")
    with pytest.raises(ConfigurationError, match="table collector has changed"):
        run(spark, folder, warehouse.folder)


def test_audit_backfills_late_statements_and_rows_in_order(
    spark, inputs, warehouse, monkeypatch
):
    monkeypatch.setattr("kerbflow.jobs.audit.trail._MAX_ENTRY_PARTS", 1)

    def run_audit(*entries):
        log_rows = records("log_id statement_id", *entries, op="INSERT", disposal_id=1)
        audit_df = disposal_audit_trail(
            spark, inputs(disposal_log=log_rows), warehouse.folder
        )
        return collect_sorted_rows(
            audit_df, "audit_id", "statement_id", "bef_total", "aft_total"
        )

    assert run_audit((10, 0), (30, 3)) == [(1, 0, None, 1), (2, 3, 1, 2)]
    expected = [(1, 0, None, 1), (2, 2, 1, 2), (3, 3, 2, 3), (4, 4, 3, 4)]
    assert run_audit((10, 0), (20, 2), (30, 3), (40, 4)) == expected
    assert run_audit((11, 0), (40, 4)) == [
        (1, 0, None, 2),
        (2, 2, 2, 3),
        (3, 3, 3, 4),
        (4, 4, 4, 5),
    ]


@pytest.mark.parametrize("cut", [1, 3])
def test_intake_tracks_rejected_ids_across_batch_boundaries(
    spark, inputs, warehouse, cut
):
    requests = [
        (1, 10, 150),
        (2, 11, -1),
        (3, 12, 60),
        (4, 10, 5),
        (5, 11, 50),
        (6, 13, 40),
    ]
    parent_tables = {
        "collector": [{"vehicle_capacity": 100}],
        "client": [{}],
        "waste_type": [{}],
    }
    for batch in (requests[:cut], requests[cut:]):
        feed = records(
            "change_id collection_id weight", *batch, op="INSERT", **COLLECTION_DEFAULTS
        )
        folder = inputs(collection_change=feed, **parent_tables)
        decisions_df = collection_intake(spark, folder, warehouse.folder)
    outcomes = "over_capacity invalid accepted duplicate over_capacity accepted".split()
    assert collect_sorted_rows(decisions_df, "change_id", "outcome") == list(
        enumerate(outcomes, start=1)
    )


@pytest.mark.parametrize("onto_result", [True, False])
def test_merge_handles_out_of_order_changes(spark, inputs, warehouse, onto_result):
    newer_changes = [(9, "UPDATE", 1, 90), (8, "DELETE", 2, None)]
    older_changes = [(5, "UPDATE", 1, 50), (4, "INSERT", 2, 40), (3, "INSERT", 4, 30)]
    for batch in (newer_changes, older_changes):
        folder = inputs(
            waste_collection=records("collection_id weight", (1, 1), (2, 2), (3, 3)),
            collection_change=records(
                "change_id op collection_id weight", *batch, **COLLECTION_DEFAULTS
            ),
        )
        input_dirs = [warehouse.folder, folder] if onto_result else folder
        merged_df = collection_merge(spark, input_dirs, warehouse.folder)
    expected = [(1, 90, 9), (3, 3, None), (4, 30, 3)]
    assert (
        collect_sorted_rows(merged_df, "collection_id", "weight", "last_change_id")
        == expected
    )


def test_inserts_can_follow_merge_in_same_warehouse(spark, inputs, warehouse):
    def write_feed(key):
        changes = records(
            "change_id collection_id",
            (key, key),
            op="INSERT",
            weight=1,
            **COLLECTION_DEFAULTS,
        )
        return inputs(
            collection_change=changes, collector=[{}], client=[{}], waste_type=[{}]
        )

    for key, job in enumerate(
        [collection_merge, collection_insert_ignore, collection_intake]
    ):
        job(spark, write_feed(key), warehouse.folder)
    stored_df = warehouse.table("waste_collection").read()
    assert collect_sorted_rows(stored_df, "collection_id", "last_change_id") == [
        (0, 0),
        (1, None),
        (2, None),
    ]


def test_reports_read_updated_remaining_capacity(spark, inputs, warehouse):
    folder = inputs(
        processing_plant=[{"capacity": 100}],
        waste_collection=[{"weight": 30}],
        disposal=[{}],
    )
    plant_capacity_remaining(spark, folder, warehouse.folder)
    summary_df = plant_processing_summary(spark, [warehouse.folder, folder])
    assert collect_sorted_rows(summary_df, "remaining_capacity") == [(70,)]
    with pytest.raises(ConfigurationError, match="both input and output"):
        plant_capacity_remaining(spark, [warehouse.folder, folder], warehouse.folder)


def test_capacity_exceeding_declared_precision_is_stored_exactly(
    spark, inputs, warehouse
):
    folder = inputs(
        processing_plant=[{"capacity": 100}],
        waste_collection=[{"weight": 90_000_000}],
        disposal=records("disposal_id", (1,), (2,)),
    )
    plant_capacity_remaining(spark, folder, warehouse.folder)
    summary_df = plant_processing_summary(spark, [warehouse.folder, folder])
    assert collect_sorted_rows(summary_df, "remaining_capacity") == [(-179_999_900,)]


def gate_tables(name, requests):
    """Build gate input tables from ``(seq_no, group, weight)`` requests (limit: 100 kg per group)."""
    defaults = {"client_id": 1, "type_id": 1, "date_collected": DAY}
    tables = {
        "collector": records("collector_id", (1,), (2,), vehicle_capacity=100),
        "client": [{}],
        "waste_type": [{}],
        "processing_plant": records("plant_id", (1,), (2,), capacity=100),
        "waste_collection": records(
            "collection_id collector_id weight",
            (1, 1, 1),
            (2, 2, 1),
            (30, 9, 30),
            (80, 9, 80),
        ),
    }
    request_rows = [
        (seq_no, 100 + seq_no, group, weight) for seq_no, group, weight in requests
    ]
    change_columns = "change_id collection_id collector_id weight"
    feeds_by_job = {
        "collection_intake": records(
            change_columns, *request_rows, op="INSERT", **defaults
        ),
        "business_limit_update": records(
            "change_id collection_id weight", *requests, op="UPDATE"
        ),
    }
    pickup_columns = "arrival_no collection_id collector_id weight_kg"
    return tables | {
        "collection_change": feeds_by_job.get(name, []),
        "collection_fragment": records(
            pickup_columns, *request_rows, collection_date=DAY
        ),
        "disposal": records(
            "disposal_id plant_id collection_id", *requests, status="Pending"
        ),
    }


@pytest.mark.parametrize(
    "name",
    [
        "business_limit_load",
        "business_limit_update",
        "collection_intake",
        "disposal_intake",
    ],
)
def test_gate_accepts_late_request_only_if_order_independent(
    spark, inputs, warehouse, name
):
    def run_gate(output_dir, *requests):
        return collect_sorted_rows(
            discover_jobs()[name](
                spark, inputs(**gate_tables(name, requests)), output_dir
            )
        )

    newer = (9, 1, 30)
    unrelated = (4, 2, 80)
    older = (5, 1, 80)
    run_gate(warehouse.folder, newer)
    with pytest.raises(
        ConfigurationError, match="5 comes too late: it belongs before 9"
    ):
        run_gate(warehouse.folder, newer, older)
    assert run_gate(warehouse.folder, newer, unrelated) == run_gate(
        None, newer, unrelated
    )


@pytest.mark.parametrize(
    "name", ["business_limit_update", "collection_intake", "collection_insert_ignore"]
)
def test_job_raises_if_input_table_grew_after_seeding(spark, inputs, warehouse, name):
    get_or_seed_table(warehouse, inputs(waste_collection=[{}]), "waste_collection")
    updated_dir = inputs(waste_collection=records("collection_id", (1,), (2,)))
    with pytest.raises(
        ConfigurationError, match="waste_collection has changed .* now has 2"
    ):
        discover_jobs()[name](spark, updated_dir, warehouse.folder)


def test_second_recovery_finds_no_orphans(spark, inputs, warehouse):
    log_rows = records(
        "log_id disposal_id collection_id", (1, 1, 1), (2, 2, 9), op="INSERT"
    )
    pickups = records("arrival_no collection_id", (1, 1), (2, 2))
    folder = inputs(collection_fragment=pickups, disposal_log=log_rows)
    assert collect_sorted_rows(
        orphan_recovery(spark, folder, warehouse.folder), "orphans"
    ) == [(1,), (1,)]
    for input_dirs in (warehouse.folder, [warehouse.folder, folder]):
        assert collect_sorted_rows(orphan_recovery(spark, input_dirs), "orphans") == [
            (0,),
            (0,),
        ]
