from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import current_date

from kerbflow.errors import ConstraintViolationError
from kerbflow.jobs.loads import bulk
from kerbflow.jobs.loads.core_schema import core_schema_load
from kerbflow.jobs.loads.paired import paired_load_all_or_nothing
from kerbflow.jobs.quality.checks import check_foreign_key
from kerbflow.jobs.quality.hardening import constraint_report, quarantine_rows
from kerbflow.sources.tables import read_table
from tests.support import records, collect_sorted_rows, sample_folder


@pytest.fixture(scope="module")
def sample():
    return sample_folder("sf0.001")


def test_core_schema_load_satisfies_constraints_after_retry(
    spark, sample, warehouse, stopped_at
):
    with stopped_at("disposal"):
        core_schema_load(spark, sample, warehouse.folder)
    for table, _, loaded_count, _ in core_schema_load(
        spark, sample, warehouse.folder
    ).collect():
        assert warehouse.table(table).read().count() == loaded_count
    assert check_foreign_key(spark, warehouse.folder).isEmpty()
    assert constraint_report(spark, warehouse.folder).filter("violations > 0").isEmpty()


def test_parent_rejection_cascades_to_child_rows(spark, inputs, warehouse):
    folder = inputs(
        collector=[{}],
        client=[{}],
        waste_type=[{"unit_cost": -1}],
        waste_collection=[{"weight": 0}],
        disposal=[{"status": "Failed"}],
    )
    core_schema_load(spark, folder, warehouse.folder)
    reasons = {
        name: warehouse.table(f"{name}_quarantine").read().first().reasons
        for name in ("waste_type", "waste_collection", "disposal")
    }
    assert reasons == {
        "waste_type": ["chk_unit_cost"],
        "waste_collection": ["chk_weight_positive", "fk_type_id"],
        "disposal": ["fk_collection_id", "fk_plant_id"],
    }


@pytest.mark.parametrize(
    "clients", [[{}, {}], [{"city": None}]], ids=["key twice", "null city"]
)
def test_invalid_input_fails_before_any_write(spark, inputs, warehouse, clients):
    with pytest.raises(ConstraintViolationError, match="client"):
        core_schema_load(spark, inputs(client=clients), warehouse.folder)
    assert warehouse.table_names() == []


def test_constraint_report_counts_violations_per_constraint(spark, inputs):
    plants = records(
        "plant_id capacity supervisor", (1, 0, None), (2, -1, "x"), (2, 5, "x")
    )
    folder = inputs(
        processing_plant=plants,
        collector=records("collector_id", (1,), (2,)),
        disposal=[{"status": "Failed"}],
    )
    report_df = constraint_report(spark, folder).filter("violations > 0")
    assert collect_sorted_rows(report_df.drop("check_condition")) == [
        ("chk_capacity_positive", "processing_plant", 3, 2, "CHECK"),
        ("fk_collection_id", "disposal", 1, 1, "FOREIGN KEY"),
        ("pk_plant_id", "processing_plant", 3, 2, "PRIMARY KEY"),
        ("supervisor_required", "processing_plant", 3, 1, "NOT NULL"),
        ("unique_vehicle_no", "collector", 2, 2, "UNIQUE"),
    ]
    conditions = {
        condition for (condition,) in collect_sorted_rows(report_df, "check_condition")
    }
    assert {
        "capacity > 0",
        "supervisor IS NOT NULL",
        "PRIMARY KEY (plant_id)",
    } <= conditions


def test_paired_load_leaves_no_partial_commits_after_retry(
    spark, sample, warehouse, stopped_at
):
    with stopped_at("node_disposal"):
        paired_load_all_or_nothing(spark, sample, warehouse.folder)
    outcomes_df = paired_load_all_or_nothing(spark, sample, warehouse.folder)
    committed_df = outcomes_df.filter("outcome = 'committed'")
    for side in ("collection", "disposal"):
        counts_df = (
            warehouse.table(f"node_{side}").read().groupBy("collection_id").count()
        )
        assert collect_sorted_rows(counts_df) == collect_sorted_rows(
            committed_df, "collection_id", f"{side}_rows"
        )
    output_dfs = (
        warehouse.table(f"node_collection{suffix}").read()
        for suffix in ("", "_quarantine")
    )
    source_df = read_table(spark, sample, "collection_fragment")
    assert sum(df.count() for df in output_dfs) == source_df.count()


def test_union_of_accepted_and_quarantined_pickups_equals_input(
    spark, sample, warehouse
):
    quarantine_rows(spark, sample, warehouse.folder)
    rejected_df = (
        warehouse.table("collection_fragment_quarantine").read().drop("reasons")
    )
    output_df = warehouse.table("collection_fragment").read().union(rejected_df)
    assert collect_sorted_rows(output_df) == collect_sorted_rows(
        read_table(spark, sample, "collection_fragment")
    )


def test_generated_transactions_match_expected_distribution(spark, sample):
    summary = bulk.bulk_transaction_load(spark, sample).collect()
    assert sorted(row.status for row in summary) == ["Completed", "Pending"]
    assert sum(row.transaction_count for row in summary) == 1_000_000
    for row in summary:
        assert row.transaction_count == pytest.approx(500_000, rel=0.01)
        assert row.avg_amount == pytest.approx(500, rel=0.01)
        assert row[3:] == (0, 1000, date(2023, 7, 1), date(2024, 6, 30))


def test_seed_determines_rows_regardless_of_partitioning(spark):
    def collect_first_rows(row_count, seed):
        return collect_sorted_rows(
            bulk.generate_transactions(spark, row_count, seed).filter(
                "transaction_id <= 50"
            )
        )

    assert (
        collect_first_rows(50, seed=1)
        == collect_first_rows(5_000, seed=1)
        != collect_first_rows(50, seed=2)
    )


def test_end_date_defaults_to_current_date(spark):
    ends_today = F.max("transaction_date") == current_date()
    assert bulk.generate_transactions(spark, 20_000, seed=0).agg(ends_today).first()[0]
