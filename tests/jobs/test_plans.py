"""Performance tests that inspect physical plans and the amount of work jobs do."""

import pytest
from pyspark.sql.functions import col, create_map, explode, lit, posexplode

from kerbflow.jobs.fragments.listings import cross_fragment_pairs
from kerbflow.jobs.reports.core import collector_totals, waste_by_city
from kerbflow.operators import folds, skew
from kerbflow.operators.gate import admit_in_order
from tests.support import (
    LARGE_DATA_SETTINGS,
    configured,
    largest_partition_share,
    get_physical_plan,
    records,
    collect_sorted_rows,
)


def test_fold_only_processes_rows_from_first_rejection_onward(spark, monkeypatch):
    fold_inputs, original_fold = [], folds.fold_groups

    def fold_spy(df, *args):
        fold_inputs.append(df)
        return original_fold(df, *args)

    monkeypatch.setattr(folds, "fold_groups", fold_spy)
    weights = {"fits": [50, 50], "fills": [90, 20, 30], "squeezed": [80, 30, 15, 10, 5]}
    exploded_weights = explode(
        create_map(*(lit(x) for pair in weights.items() for x in pair))
    )
    requests_df = (
        spark.range(1).select(exploded_weights).select("key", posexplode("value"))
    )
    result_df = admit_in_order(requests_df, ["key"], ["pos"], col("col"), lit(100))
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [
        0,
        90,
        90,
        0,
        50,
        0,
        80,
        80,
        95,
        95,
    ]
    expected = [("fills", 1), ("fills", 2), *(("squeezed", n) for n in range(1, 5))]
    assert collect_sorted_rows(fold_inputs[0], "key", "pos") == expected


@pytest.mark.parametrize(
    "size, join", [(LARGE_DATA_SETTINGS, "SortMergeJoin"), ({}, "BroadcastHashJoin")]
)
def test_pairs_are_sorted_and_balanced_without_post_join_shuffle(
    spark, inputs, size, join
):
    pickups = [(n, "AB"[n % 2], n * 37 % 101 or None) for n in range(120)]
    rows = records(
        "arrival_no node collection_id", *pickups, collector_id=1, weight_kg=30
    )
    with configured(spark, size):
        pairs_df = cross_fragment_pairs(spark, inputs(collection_fragment=rows))
        assert "Exchange" not in get_physical_plan(pairs_df).partition(join)[0]
        ids = [row.local_id or 999 for row in pairs_df.collect()]
        assert ids == sorted(ids) and len(ids) == 60 * 60
        assert largest_partition_share(pairs_df) < 0.4


@pytest.mark.parametrize("report", [waste_by_city, collector_totals])
@pytest.mark.parametrize("length, is_broadcast", [(5, True), (5000, False)])
def test_report_broadcasts_by_decoded_size(spark, inputs, report, length, is_broadcast):
    ids = [(n,) for n in range(400)]
    input_dir = inputs(
        client=records("client_id", *ids, city="x" * length),
        collector=records("collector_id", *ids, full_name="x" * length),
        waste_collection=records(
            "collection_id", *ids, client_id=1, collector_id=1, weight=2
        ),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100000"}):
        assert (
            "Broadcast" in get_physical_plan(report(spark, input_dir))
        ) == is_broadcast


def test_table_is_profiled_once_per_key(spark, as_if_large, monkeypatch):
    scans, original_profile = [], skew._profile
    monkeypatch.setattr(
        skew, "_profile", lambda *args: scans.append(1) or original_profile(*args)
    )
    df = spark.range(40).selectExpr("if(id < 20, 1, NULL) AS key")
    assert len(skew.find_hot_keys(df, ["key"])) == 2
    assert len(skew.find_hot_keys(df, ["key"], with_nulls=False)) == len(scans) == 1
