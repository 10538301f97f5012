from decimal import Decimal

import pytest

from kerbflow.errors import ConfigurationError, ConstraintViolationError
from kerbflow.jobs.limits.business import business_limit_load, should_alert
from kerbflow.jobs.limits.plants import disposal_intake
from kerbflow.jobs.limits.rulebook import DAILY_WEIGHT_RULE, RULE_TABLE, set_rule
from kerbflow.jobs.limits.vehicle import collection_intake
from tests.support import DAY, records, collect_sorted_rows


def pickups(*weights, **common_fields):
    rows = [(i, i, weight) for i, weight in enumerate(weights)]
    columns = "arrival_no collection_id weight_kg"
    return records(columns, *rows, collector_id=1, collection_date=DAY, **common_fields)


def intake_tables(*weights):
    """Build tables for a vehicle with 20 of its 100 kg used and one insert request per weight."""
    requests = [(i, 10 + i, weight) for i, weight in enumerate(weights)]
    common_fields = {
        "collector_id": 1,
        "client_id": 1,
        "type_id": 1,
        "date_collected": DAY,
    }
    return {
        "collector": [{"vehicle_capacity": 100}],
        "client": [{}],
        "waste_type": [{}],
        "waste_collection": [{"weight": 20}],
        "collection_change": records(
            "change_id collection_id weight", *requests, op="INSERT", **common_fields
        ),
    }


def plant_tables(*weights):
    """Build tables for a plant with 100 kg capacity and one disposal per weight."""
    keys = range(len(weights))
    return {
        "processing_plant": [{"capacity": 100}],
        "waste_collection": records("collection_id weight", *enumerate(weights)),
        "disposal": records(
            "disposal_id collection_id", *zip(keys, keys), status="Failed"
        ),
    }


def collect_column(df, column):
    return [row[column] for row in sorted(df.collect())]


def test_intake_resumes_after_failure_and_processes_new_requests(
    spark, inputs, warehouse, stopped_at
):
    with stopped_at("waste_collection", write=2):
        collection_intake(spark, inputs(**intake_tables(60, 30)), warehouse.folder)
    decisions_df = collection_intake(
        spark, inputs(**intake_tables(60, 30, 20, 1)), warehouse.folder
    )
    assert collect_column(decisions_df, "attempted_total") == [80, 110, 100, 101]
    assert collect_column(warehouse.table("waste_collection").read(), "weight") == [
        20,
        60,
        20,
    ]
    assert (
        collect_column(warehouse.table("refused_collection").read(), "outcome")
        == ["over_capacity"] * 2
    )


def test_strict_intake_writes_all_or_nothing(spark, inputs, warehouse):
    with pytest.raises(ConstraintViolationError, match="1 over_capacity"):
        collection_intake(
            spark, inputs(**intake_tables(60, 30)), warehouse.folder, strict=True
        )
    assert warehouse.table_names() == []
    collection_intake(spark, inputs(**intake_tables(60)), warehouse.folder, strict=True)
    assert warehouse.table("waste_collection").read().count() == 2


def test_business_load_resumes_and_deduplicates_against_rejected_ids(
    spark, inputs, warehouse, stopped_at
):
    with stopped_at("refused_pickup"):
        business_limit_load(
            spark, inputs(collection_fragment=pickups(80, 30)), warehouse.folder
        )
    next_batch = pickups(80, 30, 15, 5, 1, 1)
    next_batch[-1]["collection_id"] = 1
    decisions_df = business_limit_load(
        spark, inputs(collection_fragment=next_batch), warehouse.folder
    )
    assert collect_column(decisions_df, "attempted_total") == [
        80,
        110,
        95,
        100,
        101,
        None,
    ]
    assert collect_column(
        warehouse.table("collection_fragment").read(), "weight_kg"
    ) == [80, 15, 5]
    rejection_reasons = collect_column(
        warehouse.table("refused_pickup").read(), "outcome"
    )
    assert rejection_reasons == ["over_limit", "over_limit", "duplicate"]


def test_strict_business_load_writes_no_pickups_on_violation(spark, inputs, warehouse):
    folder = inputs(collection_fragment=pickups(80, 30, -1))
    with pytest.raises(ConstraintViolationError, match="1 invalid, 1 over_limit"):
        business_limit_load(spark, folder, warehouse.folder, strict=True)
    assert set(warehouse.table_names()) <= {RULE_TABLE}


@pytest.mark.parametrize(
    ("active", "refused", "alerts"), [(True, 1, [1, 0]), (False, 0, [0, 0])]
)
def test_threshold_comes_from_the_active_rule(
    spark, inputs, warehouse, active, refused, alerts
):
    set_rule(warehouse, "ANOTHER_RULE", Decimal(1))
    set_rule(warehouse, DAILY_WEIGHT_RULE, Decimal(500))
    set_rule(warehouse, DAILY_WEIGHT_RULE, Decimal(50), active=active)
    folder = inputs(collection_fragment=pickups(80, 50, status="SCHEDULED"))
    outcomes = collect_column(
        business_limit_load(spark, folder, warehouse.folder), "outcome"
    )
    assert outcomes.count("over_limit") == refused
    assert (
        collect_column(should_alert(spark, folder, warehouse.folder), "alert") == alerts
    )


def test_should_alert_is_registered_as_sql_function(spark, inputs):
    should_alert(spark, inputs(collection_fragment=pickups(80, 15)))
    alerts_df = spark.sql(
        """
        SELECT n, should_alert(collector, :day, weight) AS alert
        FROM VALUES (0, 1, 5), (1, 1, 5.01), (2, 2, 100), (3, NULL, 101), (4, 1, NULL)
            AS planned (n, collector, weight)
        """,
        {"day": DAY},
    )
    assert collect_column(alerts_df, "alert") == [0, 1, 0, 1, 0]


def test_disposals_are_deducted_once_and_plant_capacity_stays_positive(
    spark, inputs, warehouse, stopped_at
):
    with stopped_at("processing_plant"):
        disposal_intake(spark, inputs(**plant_tables(100, 60)), warehouse.folder)
    decisions_df = disposal_intake(
        spark, inputs(**plant_tables(100, 60, 40, 39.99)), warehouse.folder
    )
    assert collect_column(decisions_df, "outcome") == [
        "plant_full",
        "accepted",
        "plant_full",
        "accepted",
    ]
    assert collect_sorted_rows(
        warehouse.table("processing_plant").read(), "capacity"
    ) == [(Decimal("0.01"),)]
    assert collect_column(warehouse.table("disposal").read(), "disposal_id") == [1, 3]
    assert collect_column(
        warehouse.table("refused_disposal").read(), "disposal_id"
    ) == [0, 2]


def test_disposal_intake_rejects_output_folder_as_input(spark, inputs, warehouse):
    with pytest.raises(ConfigurationError, match="both input and output"):
        disposal_intake(
            spark, [warehouse.folder, inputs(**plant_tables(1))], warehouse.folder
        )
