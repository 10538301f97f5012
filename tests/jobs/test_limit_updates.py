"""Compare weight updates under the stored daily limit with a sequential reference implementation."""

import pyarrow.parquet as pq

from kerbflow import cli
from kerbflow.jobs.limits.updates import business_limit_update
from kerbflow.jobs.limits.vehicle import limit_update_gate
from tests.awkward import generate_edge_case_tables
from tests.support import DAY, records, collect_sorted_rows, sample_folder


def replay_sequentially(folder):
    """Apply updates in order and return the decisions and each collection's final weight."""
    collections, change_feed = (
        pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in ("waste_collection", "collection_change")
    )
    weights = {row["collection_id"]: row["weight"] for row in collections}
    shifts = {
        r["collection_id"]: (r["collector_id"], r["date_collected"])
        for r in collections
    }
    requests = (row for row in change_feed if row["op"] == "UPDATE")
    updates = {
        (row["change_id"], row["collection_id"], row["weight"]) for row in requests
    }
    decisions = []
    for change_id, key, weight in sorted(updates):
        outcome = "invalid" if key in weights else "not_found"
        attempted_total = None
        if key in weights and weight is not None and weight > 0:
            daily_total = sum(
                w
                for other_key, w in weights.items()
                if shifts[other_key] == shifts[key]
            )
            attempted_total = daily_total - weights[key] + weight
            outcome = "over_limit" if attempted_total > 100 else "applied"
        if outcome == "applied":
            weights[key] = weight
        decisions.append((change_id, key, outcome, attempted_total, weights.get(key)))
    return decisions, sorted(weights.items())


def assert_matches_sequential_replay(spark, folder, warehouse):
    decisions, final_weights = replay_sequentially(folder)
    assert (
        collect_sorted_rows(business_limit_update(spark, folder, warehouse.folder))
        == decisions
    )
    assert (
        collect_sorted_rows(
            warehouse.table("waste_collection").read(), "collection_id", "weight"
        )
        == final_weights
    )
    rejected_ids = collect_sorted_rows(
        warehouse.table("refused_update").read(), "change_id"
    )
    assert rejected_ids == [row[:1] for row in decisions if row[2] != "applied"]


def test_sample_tables_with_failure_before_target_write(spark, warehouse, stopped_at):
    with stopped_at("waste_collection", write=2):
        business_limit_update(spark, sample_folder("sf0.001"), warehouse.folder)
    assert_matches_sequential_replay(spark, sample_folder("sf0.001"), warehouse)


def test_edge_case_tables(spark, as_if_large, inputs, warehouse):
    assert_matches_sequential_replay(
        spark, inputs(**generate_edge_case_tables(seed=3)), warehouse
    )


def test_updates_use_rule_set_via_cli(spark, inputs, warehouse):
    def run_update(change_id):
        change = {
            "change_id": change_id,
            "op": "UPDATE",
            "collection_id": 2,
            "weight": 25,
        }
        folder = inputs(
            waste_collection=records("collection_id weight", (1, 80), (2, 15)),
            collection_change=[change | {"collector_id": 1, "date_collected": DAY}],
        )
        within_limit = (
            limit_update_gate(spark, [warehouse.folder, folder])
            .first()
            .within_daily_limit
        )
        return (
            within_limit,
            collect_sorted_rows(business_limit_update(spark, folder, warehouse.folder))[
                -1
            ],
        )

    rule_args = ["rule", "--output", warehouse.folder]
    assert cli.main([*rule_args, "--threshold", "104.99"]) == 0
    assert run_update(1) == (False, (1, 2, "over_limit", 105, 15))
    assert cli.main([*rule_args, "--active", "N"]) == 0
    assert run_update(2) == (True, (2, 2, "applied", 105, 25))
    rule_table = warehouse.table("business_limits")
    assert str(rule_table.read().first().threshold) == "104.99"
    assert cli.main([*rule_args, "--threshold", "0.001"]) == 1
    assert cli.main([*rule_args, "--no-threshold"]) == 0
    assert collect_sorted_rows(rule_table.read(), "threshold", "active") == [
        (None, "N")
    ]
