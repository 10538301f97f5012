from decimal import Decimal

import pytest

from kerbflow.catalog import discover_jobs
from kerbflow.jobs.fragments.listings import fragment_first_rows, heavy_collections
from kerbflow.jobs.locks.blocking import blocking_chains, blocking_pairs
from kerbflow.jobs.reports import core
from tests.support import get_physical_plan, records, collect_sorted_rows, sample_folder

ASCENDING, DESCENDING = 1, -1


@pytest.fixture(scope="module")
def sample():
    return sample_folder("sf0.001")


def test_mean_is_rounded_once(spark, inputs):
    weights = [(key, 100 if key == 0 else 0) for key in range(20_001)]
    input_dir = inputs(
        collector=[{}],
        waste_type=[{}],
        waste_collection=records("collection_id weight", *weights),
    )
    (row,) = core.top_recycling_collectors(spark, input_dir).collect()
    assert row.average_weight_per_collection == Decimal("0.00")


def test_plant_summary_is_registered_as_view(spark, sample):
    summary_df = core.plant_processing_summary(spark, sample)
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM plant_processing_summary")
    ) == collect_sorted_rows(summary_df)


def test_interrupted_run_keeps_previous_report_and_rerun_overwrites_it(
    spark, sample, inputs, warehouse, stopped_at
):
    core.core_report_run(spark, sample, warehouse.folder)
    report_table = warehouse.table("waste_by_city")
    empty_dir = inputs()
    with stopped_at("waste_by_city"):
        core.core_report_run(spark, empty_dir, warehouse.folder)
    assert collect_sorted_rows(report_table.read()) == collect_sorted_rows(
        core.waste_by_city(spark, sample)
    )
    core.core_report_run(spark, empty_dir, warehouse.folder)
    assert report_table.read().isEmpty()


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample):
    assert "struct<client_id:bigint,city:string>" in get_physical_plan(
        core.waste_by_city(spark, sample)
    )
    plan = get_physical_plan(heavy_collections(spark, sample))
    assert "EqualTo(node,A)" in plan and "GreaterThan(weight_kg,16.00)" in plan


def test_heavy_collections_logs_row_count(spark, sample, caplog):
    with caplog.at_level("INFO", "kerbflow"):
        row_count = heavy_collections(spark, sample).count()
    assert f"heavy collections listed: {row_count}" in caplog.text


def test_unordered_preview_does_not_sort(spark, sample):
    preview_df = fragment_first_rows(spark, sample, rows=7, ordered=False)
    assert preview_df.count() == 7
    assert "TakeOrdered" not in get_physical_plan(preview_df)


def session(pid, held_resources=(), awaited_resources=()):
    locks = [
        {"locktype": "transactionid", "transactionid": resource, "is_granted": granted}
        for granted, resources in ((True, held_resources), (False, awaited_resources))
        for resource in resources
    ]
    return {"pid": pid, "lock_list": locks}


def test_granted_only_excludes_waiting_sessions_as_blockers(spark, inputs):
    input_dir = inputs(
        session_snapshot=[session(1, [9]), session(2, [], [9]), session(3, [], [9])]
    )
    pairs_df = blocking_pairs(spark, input_dir, granted_only=True)
    assert collect_sorted_rows(pairs_df, "blocked_pid", "blocking_pid") == [
        (2, 1),
        (3, 1),
    ]


def test_lock_upgrade_deadlocks_only_with_concurrent_upgrade(spark, inputs):
    sole_holder = [session(1, [10], [10]), session(2, [], [10])]
    blocked_by_reader = [session(3, [20], [20]), session(4, [20])]
    both_upgrading = [session(5, [30], [30]), session(6, [30], [30])]
    input_dir = inputs(
        session_snapshot=sole_holder + blocked_by_reader + both_upgrading
    )
    assert collect_sorted_rows(
        blocking_chains(spark, input_dir).drop("snapshot_id")
    ) == [
        (2, 1, 1, False),
        (3, 1, 4, False),
        (5, 1, None, True),
        (6, 1, None, True),
    ]
