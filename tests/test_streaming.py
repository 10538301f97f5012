"""Check that restarts, batch boundaries and late duplicates do not affect final stream output."""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit

from kerbflow.catalog import discover_jobs, get_equivalent_sql
from kerbflow.sources import incremental
from kerbflow.sources.tables import read_table, read_tables
from kerbflow.sources.values import values_frame
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming import changes, feeds, gates, matching, routing, totals
from tests.awkward import generate_edge_case_tables
from tests.support import (
    DAY,
    assert_matches_sql,
    get_physical_plan,
    records,
    collect_sorted_rows,
    write_tables,
)

# For each job, the (table, write number) of a write partway through its second micro-batch.
INTERRUPTION_POINTS = {
    "stream_vehicle_capacity_gate": ("vehicle_gate_loads", 3),
    "stream_business_limit_gate": ("business_gate_loads", 2),
    "stream_plant_capacity": ("plant_capacity_updates", 3),
    "stream_city_daily_totals": ("city_daily_total_updates", 2),
    "stream_audit": ("disposal_audit", 2),
    "stream_collection_merge": ("live_collection_quarantine", 2),
    "stream_pair_matching": ("matched_pair", 2),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("feeds") / "tables", **generate_edge_case_tables(seed=6)
    )


def test_aggregation_preserves_state_when_written_batch_is_replayed(
    spark, folder, warehouse, stopped_at, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_PARTS", 1)
    job = discover_jobs()["stream_city_daily_totals"]
    # The third write is the compaction that runs right after the second batch is written.
    with stopped_at("city_daily_total_updates", write=3):
        job(spark, folder, warehouse.folder)
    assert_matches_sql(
        job(spark, folder, warehouse.folder), get_equivalent_sql(job), folder
    )
    assert warehouse.table("city_daily_total_updates").part_count() == 1


def test_routing_is_idempotent_and_records_quarantine_reasons(spark, folder, warehouse):
    job = routing.stream_fragment_routing
    job(spark, folder, warehouse.folder, batches=2)
    assert_matches_sql(
        job(spark, folder, warehouse.folder, batches=2), get_equivalent_sql(job), folder
    )
    is_misrouted = "(destination = 'quarantine') <> (size(reasons) > 0)"
    assert routing.routed_pickups(warehouse).filter(is_misrouted).isEmpty()
    assert_matches_sql(
        job(spark, folder, warehouse.folder, batches=5), get_equivalent_sql(job), folder
    )


def with_late_duplicates(df, key):
    first_batch, second_batch = feeds.split_by_range(df, key, 2)
    return [first_batch, second_batch.union(first_batch), df]


def test_vehicle_gate_deduplicates_across_batches(spark, folder, warehouse):
    feed_df, *static_dfs = read_tables(
        spark, folder, "collection_change", "waste_collection", "collector"
    )
    inbox = feeds.Inbox(warehouse, "late", "collection_change")
    writer = gates.vehicle_gate_writer(inbox.stream(), *static_dfs, warehouse)
    feeds.replay(writer, {inbox: with_late_duplicates(feed_df, "change_id")})
    decisions_df = warehouse.table("vehicle_gate_decision").read()
    assert_matches_sql(
        decisions_df.select(
            "change_id", "attempted_total", "vehicle_capacity", "accepted"
        ),
        get_equivalent_sql(gates.stream_vehicle_capacity_gate),
        folder,
    )
    quarantined_ids = collect_sorted_rows(
        warehouse.table("vehicle_gate_quarantine").read(), "change_id"
    )
    assert len(quarantined_ids) == len(set(quarantined_ids)) > 0


def test_split_by_range_covers_min_and_max_bigint_keys(spark):
    keys = [-(2**63), -1, 0, 2**63 - 1]
    df = spark.range(1).select(explode(lit(keys)).alias("key"))
    assert [
        key
        for batch in feeds.split_by_range(df, "key", 3)
        for (key,) in collect_sorted_rows(batch)
    ] == keys


def pushed_filters(df):
    return " ".join(re.findall(r"PushedFilters: .*", get_physical_plan(df)))


def test_daily_load_state_survives_many_batches_and_restart(
    spark, as_if_large, warehouse
):
    def open_loads_table():
        return gates.daily_loads_table(
            Warehouse(spark, warehouse.folder).table("loads"), ["who", "day"]
        )

    def create_loads_df(*rows):
        return values_frame(
            spark, rows, "who bigint, day date, stored_total decimal(20,2)"
        )

    state = open_loads_table()
    state.open_with(
        create_loads_df(*((n, DAY - timedelta(days=n % 300), n) for n in range(30_000)))
    )
    for batch_id in range(20):
        state.add(
            create_loads_df((0, DAY, 1), (-1, DAY + timedelta(days=batch_id), 1)),
            batch_id,
        )
        if batch_id == 15:
            state = open_loads_table()
            state.add(create_loads_df((0, DAY, 1000)), batch_id)
    matched_df = state.rows_for(create_loads_df((0, DAY, 0), (300, DAY, 0)))
    assert collect_sorted_rows(matched_df, "who", "stored_total") == [
        (0, 20),
        (300, 300),
    ]
    assert f"GreaterThanOrEqual(day,{DAY})" in pushed_filters(matched_df)
    assert state.table.part_count() < 8
    assert any("-opening-" in path for path in state.table.read().inputFiles())


def test_run_deletes_parts_it_has_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_PARTS", 2)
    previous_run_table = Warehouse(spark, warehouse.folder).table("ids")
    incremental.IncrementalTable(previous_run_table, ["id"]).add(spark.range(1), 0)
    state = incremental.IncrementalTable(warehouse.table("ids"), ["id"])
    for batch_id in range(1, 9):
        state.add(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(state.read()) == [(n,) for n in range(9)]
    assert {"batch0", "batch8"} <= set(state.table.labels())
    assert len(list(Path(state.table.path).iterdir())) <= 5


def test_plant_batch_pushes_down_collection_id_ranges(
    spark, as_if_large, inputs, monkeypatch
):
    scans, original_charges = [], totals.charges
    monkeypatch.setattr(
        totals,
        "charges",
        lambda batch_df, scan_df: scans.append(scan_df)
        or original_charges(batch_df, scan_df),
    )
    folder = inputs(
        processing_plant=[{"capacity": 9}],
        waste_collection=records("collection_id", *zip(range(1000))),
        disposal=records("disposal_id collection_id", (1, 3), (2, 4), (3, 900)),
    )
    assert collect_sorted_rows(
        totals.stream_plant_capacity(spark, folder, batches=1)
    ) == [(1, 3, 6)]
    assert "GreaterThanOrEqual(collection_id,900)" in pushed_filters(scans[0])
    assert scans[0].count() == 3


def test_quantile_split_is_balanced_and_preserves_all_rows(spark):
    keys = [None, None, -(2**63), *range(90), 2**63 - 1]
    df = values_frame(spark, zip(keys), "key bigint")
    batches = [
        collect_sorted_rows(batch)
        for batch in feeds.split_feeds_by_quantile([df], "key", 3)[0]
    ]
    assert sum(batches, []) == list(zip(keys))
    assert all(30 <= len(batch) <= 33 for batch in batches)
    (null_key_batches,) = feeds.split_feeds_by_quantile(
        [df.filter("key IS NULL")], "key", 2
    )
    assert [batch.count() for batch in null_key_batches] == [2, 0]


def test_pairs_are_matched_across_batches_in_any_order(
    spark, folder, warehouse, stopped_at
):
    keys = {"collection_fragment": "arrival_no", "disposal_log": "log_id"}
    inboxes = {table: feeds.Inbox(warehouse, "any_order", table) for table in keys}

    def replay_undelivered():
        writer = matching.pair_matching_writer(
            *(i.stream() for i in inboxes.values()), warehouse
        )
        batches_by_inbox = {}
        for table, key in keys.items():
            undelivered_df = inboxes[table].undelivered(
                read_table(spark, folder, table), key
            )
            batches_by_inbox[inboxes[table]] = feeds.split_by_hash(
                undelivered_df, key, 3
            )
        feeds.replay(writer, batches_by_inbox)

    with stopped_at(matching.MATCHED_PAIR_TABLE, 2):
        replay_undelivered()
    replay_undelivered()
    pairs_df = warehouse.table(matching.MATCHED_PAIR_TABLE).read()
    assert_matches_sql(
        pairs_df, get_equivalent_sql(matching.stream_pair_matching), folder
    )
