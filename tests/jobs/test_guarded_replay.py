"""Compare the guarded change replay with a sequential reference implementation."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from kerbflow.jobs.limits.replay import guarded_change_replay
from tests.awkward import generate_edge_case_tables
from tests.support import DAY, records, collect_sorted_rows, sample_folder


def replay_sequentially(folder):
    """Apply requests in order and return the final rows and the rejected change IDs."""
    collectors, collections, change_feed = (
        pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in ("collector", "waste_collection", "collection_change")
    )
    capacities = {row["collector_id"]: row["vehicle_capacity"] for row in collectors}
    weights = {row["collection_id"]: row["weight"] for row in collections}
    requests = [
        row for _, row in sorted({row["change_id"]: row for row in change_feed}.items())
    ]
    shifts, rejected_ids = {}, []
    for row in collections + [row for row in requests if row["op"] == "INSERT"]:
        key, *shift = row["collection_id"], row["collector_id"], row["date_collected"]
        if None not in (key, *shift):
            shifts.setdefault(key, shift)
    for row in requests:
        key, weight = row["collection_id"], row["weight"]
        if row["op"] == "DELETE":
            weights.pop(key, None)
        elif key in shifts and row["op"] == ("UPDATE" if key in weights else "INSERT"):
            other_weight = sum(
                w for k, w in weights.items() if k != key and shifts[k] == shifts[key]
            )
            limit = capacities.get(shifts[key][0])
            if (
                weight is None
                or weight <= 0
                or (limit is not None and other_weight + weight > limit)
            ):
                rejected_ids.append((row["change_id"],))
            else:
                weights[key] = weight
    return (
        sorted((key, *shifts[key], weight) for key, weight in weights.items()),
        rejected_ids,
    )


def assert_matches_sequential_replay(spark, folder, warehouse):
    expected_rows, rejected_ids = replay_sequentially(folder)
    assert (
        collect_sorted_rows(guarded_change_replay(spark, folder, warehouse.folder))
        == expected_rows
    )
    assert (
        collect_sorted_rows(warehouse.table("refused_change").read(), "change_id")
        == rejected_ids
    )


def test_sample_tables(spark, warehouse):
    assert_matches_sequential_replay(spark, sample_folder("sf0.001"), warehouse)


def test_empty_tables(spark, inputs, warehouse):
    assert_matches_sequential_replay(spark, inputs(), warehouse)


def test_edge_case_tables(spark, as_if_large, inputs, warehouse):
    assert_matches_sequential_replay(
        spark, inputs(**generate_edge_case_tables(seed=2)), warehouse
    )


@pytest.mark.parametrize(
    "capacities", [(300, 250), (None, -1_000_000)], ids=["tight", "unbinding"]
)
def test_hot_shift_keys(spark, as_if_large, inputs, warehouse, capacities):
    rng = random.Random(5)
    requests = [
        {
            "change_id": change_id,
            "op": rng.choice(["INSERT", "UPDATE", "DELETE"]),
            "collection_id": rng.randrange(40),
            "collector_id": rng.randrange(2),
            "date_collected": DAY + timedelta(days=change_id // 150),
            "weight": rng.randrange(-2, 60),
        }
        for change_id in range(240)
    ]
    folder = inputs(
        collector=records("collector_id vehicle_capacity", *enumerate(capacities)),
        waste_collection=records(
            "collection_id collector_id weight",
            *((key, key % 2, key * 7 - 9) for key in range(9)),
        ),
        collection_change=requests,
    )
    assert_matches_sequential_replay(spark, folder, warehouse)


def test_stored_table_keeps_client_and_type_from_latest_insert(
    spark, inputs, warehouse
):
    requests = [(1, "UPDATE", 1, 8), (2, "DELETE", 2, None), (3, "INSERT", 2, 9)]
    folder = inputs(
        waste_collection=records("collection_id client_id", (1, 5), (2, 5)),
        collection_change=records(
            "change_id op collection_id client_id", *requests, weight=3
        ),
    )
    guarded_change_replay(spark, folder, warehouse.folder)
    stored_df = warehouse.table("waste_collection").read()
    assert collect_sorted_rows(stored_df, "collection_id", "client_id", "weight") == [
        (1, 5, 3),
        (2, 9, 3),
    ]
