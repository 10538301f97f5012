import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from kerbflow.errors import ConstraintViolationError
from kerbflow.jobs.reports.plant_summary import (
    CURRENT_SUMMARY_VIEW,
    PlantSummary,
    RowChanges,
)
from kerbflow.sources import incremental
from kerbflow.sources.values import values_frame
from tests.support import collect_sorted_rows

PLANTS = range(5)
STATUSES = ("Completed", "Processing", "Pending", "Failed")


def collection_rows(spark, weights):
    return values_frame(
        spark, weights.items(), "collection_id bigint, weight decimal(10,2)"
    )


def disposal_rows(spark, disposals):
    schema = "disposal_id bigint, collection_id bigint, plant_id bigint, status string"
    return values_frame(
        spark, ((key, *disposal) for key, disposal in disposals.items()), schema
    )


def open_summary(spark, warehouse, weights, disposals):
    summary = PlantSummary(warehouse)
    plants_df = plant_rows(spark, PLANTS)
    summary.open_with(
        plants_df, collection_rows(spark, weights), disposal_rows(spark, disposals)
    )
    return summary


def plant_rows(spark, plant_ids):
    return values_frame(spark, zip(plant_ids), "plant_id bigint")


def recompute_summary(weights, disposals, plant_ids=PLANTS):
    for plant_id in sorted(plant_ids):
        plant_disposals = [
            (key, status)
            for key, plant, status in disposals.values()
            if plant == plant_id
        ]
        matched_weights = [weights[key] for key, _ in plant_disposals if key in weights]
        total = sum(matched_weights) if matched_weights else None
        mean = (
            (total / len(matched_weights)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if matched_weights
            else None
        )
        status_counts = [
            sum(status == target for _, status in plant_disposals)
            for target in STATUSES[:3]
        ]
        yield plant_id, len(plant_disposals), total, mean, *status_counts


def test_incremental_refresh_with_mixed_batches_matches_full_recompute(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_PARTS", 2)
    rng = random.Random(3)

    def generate_weights(count):
        keys = rng.sample(range(24), count)
        return {key: Decimal(rng.randint(-500, 9000)) / 100 for key in keys}

    def generate_disposals(count):
        return {
            key: (
                rng.choice([7, rng.randrange(24)]),
                rng.randrange(1, 6),
                rng.choice(STATUSES),
            )
            for key in rng.sample(range(70), count)
        }

    weights, disposals = generate_weights(16), generate_disposals(50)
    summary = open_summary(spark, warehouse, weights, disposals)
    expected_snapshots = [list(recompute_summary(weights, disposals))]
    plant_ids = set(PLANTS)
    for batch_no, (new_plants, deleted_plants) in enumerate(
        [({5}, {2}), ({1}, {9}), ({2}, {0})], start=1
    ):
        deleted_weights, new_weights = generate_weights(5), generate_weights(9)
        deleted_disposals, new_disposals = generate_disposals(8), generate_disposals(25)
        summary.refresh(
            f"batch_of_day{batch_no}",
            RowChanges(
                collection_rows(spark, new_weights),
                collection_rows(spark, deleted_weights),
            ),
            RowChanges(
                disposal_rows(spark, new_disposals),
                disposal_rows(spark, deleted_disposals),
            ),
            RowChanges(
                plant_rows(spark, new_plants), plant_rows(spark, deleted_plants)
            ),
        )
        plant_ids = plant_ids - deleted_plants | new_plants
        cascade_keys = deleted_weights.keys() & weights.keys()
        disposals = {
            k: v
            for k, v in disposals.items()
            if k not in deleted_disposals and v[0] not in cascade_keys
        }
        disposals |= new_disposals
        weights = {
            key: weights[key] for key in weights.keys() - deleted_weights.keys()
        } | new_weights
        expected_snapshots.append(
            list(recompute_summary(weights, disposals, plant_ids))
        )
    assert [
        collect_sorted_rows(summary.read(batch_no)) for batch_no in range(4)
    ] == expected_snapshots
    assert (
        collect_sorted_rows(spark.table(CURRENT_SUMMARY_VIEW)) == expected_snapshots[-1]
    )


def test_interrupted_refresh_applies_once_and_writes_only_affected_plant(
    spark, warehouse, stopped_at
):
    weights = {1: Decimal(10), 2: Decimal(20)}
    disposals = {1: (1, 0, "Pending"), 2: (1, 0, "Failed"), 3: (2, 1, "Pending")}
    summary = open_summary(spark, warehouse, weights, disposals)
    updates_df = collection_rows(spark, {1: Decimal(15)})
    with stopped_at("plant_summary"):
        summary.refresh("reweigh", RowChanges(updates_df))
    summary = PlantSummary(warehouse)
    assert summary.refresh("reweigh", RowChanges(updates_df)) == 1
    assert collect_sorted_rows(summary.read()) == list(
        recompute_summary(weights | {1: Decimal(15)}, disposals)
    )
    assert collect_sorted_rows(
        warehouse.table("plant_summary").read_part("batch1"), "plant_id"
    ) == [(0,)]
    with pytest.raises(ConstraintViolationError, match="one row per collection_id"):
        summary.refresh("twice", RowChanges(updates_df.union(updates_df)))
