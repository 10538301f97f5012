"""Reprocessing after late-arriving requests must produce the same tables as a single full run."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbflow.catalog import discover_jobs
from kerbflow.errors import ConfigurationError, ConstraintViolationError
from kerbflow.jobs.limits.business import business_limit_load
from kerbflow.jobs.limits.updates import business_limit_update
from kerbflow.jobs.limits.vehicle import collection_intake
from kerbflow.operators.changes import update_where
from kerbflow.sources.tables import get_or_seed_table
from kerbflow.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import DAY, records, collect_sorted_rows, write_tables

# Source table and request key column for each limit enforcement job.
FEEDS = {
    "business_limit_load": ("collection_fragment", "arrival_no"),
    "business_limit_update": ("collection_change", "change_id"),
    "collection_intake": ("collection_change", "change_id"),
    "disposal_intake": ("disposal", "disposal_id"),
}


def run_shuffled(spark, name, place):
    job, tables, (feed, key) = (
        discover_jobs()[name],
        generate_edge_case_tables(seed=5),
        FEEDS[name],
    )
    full, incremental = (
        Warehouse(spark, str(place / subdir)) for subdir in ("once", "parts")
    )
    expected_df = job(spark, write_tables(place / "whole", **tables), full.folder)
    for batch in range(3):
        rows = [
            row for row in tables[feed] if random.Random(row[key]).randrange(3) == batch
        ]
        folder = write_tables(place / f"part{batch}", **(tables | {feed: rows}))
        decisions_df = job(spark, folder, incremental.folder, rejudge=True)
    assert collect_sorted_rows(decisions_df) == collect_sorted_rows(expected_df)
    # Skip the rule table because it includes a write timestamp.
    for table in set(full.table_names()) - {"business_limits"}:
        assert collect_sorted_rows(
            incremental.table(table).read()
        ) == collect_sorted_rows(full.table(table).read()), table
    (revision_table,) = set(incremental.table_names()) - set(full.table_names())
    assert not incremental.table(revision_table).read().filter("withdrawn").isEmpty()


@pytest.fixture(scope="module")
def shuffled_runs(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_shuffled, spark, name, tmp_path_factory.mktemp(name))
            for name in FEEDS
        }


@pytest.mark.parametrize("name", FEEDS)
def test_out_of_order_batches_match_full_run(shuffled_runs, name):
    shuffled_runs[name].result()


@pytest.fixture
def load(spark, inputs, warehouse):
    """Load pickups ``(arrival, id, collector, weight)`` of one day, whose limit is 100 kg."""

    def load_pickups(*pickups):
        columns = "arrival_no collection_id collector_id weight_kg"
        folder = inputs(
            collection_fragment=records(columns, *pickups, collection_date=DAY)
        )
        decisions_df = business_limit_load(
            spark, folder, warehouse.folder, rejudge=True
        )
        return dict(collect_sorted_rows(decisions_df, "arrival_no", "outcome"))

    return load_pickups


def test_late_duplicate_id_frees_other_collector_capacity_across_retries(
    load, warehouse, stopped_at
):
    load((1, 9, 2, 10), (5, 7, 2, 60), (6, 8, 2, 50), (7, 8, 3, 5), (8, 6, 4, 5))
    for table in ("pickup_decision", "refused_pickup"):
        with stopped_at(table):
            load((2, 7, 1, 20))
    rejected = {
        arrival
        for arrival, outcome in load((2, 7, 1, 20)).items()
        if outcome != "accepted"
    }
    assert rejected == {5, 7}
    assert collect_sorted_rows(
        warehouse.table("refused_pickup").read(), "arrival_no"
    ) == [(5,), (7,)]
    stored_df = warehouse.table("collection_fragment").read()
    assert collect_sorted_rows(stored_df, "arrival_no") == [(1,), (2,), (6,), (8,)]
    revisions_df = warehouse.table("pickup_decision_revision").read()
    assert collect_sorted_rows(revisions_df, "arrival_no", "withdrawn", "outcome") == [
        (2, False, "accepted"),
        (5, False, "duplicate"),
        (5, True, "accepted"),
        (6, False, "accepted"),
        (6, True, "over_limit"),
    ]


def test_reprocessing_appends_when_no_rows_are_removed(load, warehouse):
    load((5, 1, 1, 30))
    assert load((2, 2, 1, 20)) == {2: "accepted", 5: "accepted"}
    assert warehouse.table("collection_fragment").part_count() == 2


def reweigh(warehouse, collection_id, weight):
    table = warehouse.table("waste_collection")
    df = table.read()
    updated_df = update_where(df, df.collection_id == collection_id, {"weight": weight})
    table.replace(updated_df.drop("updated"))


def test_retracted_update_is_rolled_back_unless_row_has_changed(
    spark, inputs, warehouse
):
    def run_update(*update):
        folder = inputs(
            waste_collection=records("collection_id weight", (1, 10), (2, 15)),
            collection_change=records(
                "change_id collection_id weight", update, op="UPDATE"
            ),
        )
        business_limit_update(spark, folder, warehouse.folder, rejudge=True)
        return collect_sorted_rows(
            warehouse.table("waste_collection").read(), "collection_id", "weight"
        )

    assert run_update(9, 1, 70) == [(1, 70), (2, 15)]
    assert run_update(5, 2, 80) == [(1, 10), (2, 80)]
    reweigh(warehouse, 2, 81)
    with pytest.raises(
        ConfigurationError, match="collection_id 2 cannot be judged again"
    ):
        run_update(3, 1, 30)


def test_accepted_collection_cannot_be_retracted_once_modified_or_referenced(
    spark, inputs, warehouse
):
    def run_intake(*insert):
        common_fields = {
            "collector_id": 1,
            "client_id": 1,
            "type_id": 1,
            "date_collected": DAY,
        }
        change_feed = records(
            "change_id collection_id weight", insert, op="INSERT", **common_fields
        )
        parent_tables = {
            "collector": [{"vehicle_capacity": 100}],
            "client": [{}],
            "waste_type": [{}],
        }
        folder = inputs(collection_change=change_feed, **parent_tables)
        collection_intake(spark, folder, warehouse.folder, rejudge=True)

    run_intake(9, 1, 30)
    reweigh(warehouse, 1, 31)
    with pytest.raises(
        ConfigurationError, match="collection_id 1 cannot be judged again"
    ):
        run_intake(5, 2, 80)
    get_or_seed_table(warehouse, inputs(disposal=[{"disposal_id": 4}]), "disposal")
    with pytest.raises(ConstraintViolationError, match="disposal 4 refers to it"):
        run_intake(5, 2, 80)
    assert collect_sorted_rows(
        warehouse.table("collection_decision").read(), "change_id"
    ) == [(9,)]
