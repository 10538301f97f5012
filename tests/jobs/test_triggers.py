import pytest
from pyspark.sql.functions import col, udf

from kerbflow import cli
from kerbflow.jobs.changes.scripts import ScriptRunner
from kerbflow.jobs.changes.statements import (
    STATEMENT_LOG_TABLE,
    Delete,
    Insert,
    Update,
    execute,
    get_rejected_rows,
)
from kerbflow.jobs.changes.triggers import NODE_AUDIT_TABLE
from kerbflow.sources.tables import read_table
from kerbflow.sources.values import values_frame
from tests.support import DAY, records, collect_sorted_rows


@pytest.fixture
def folder(inputs):
    pickups = records(
        "arrival_no collection_id weight_kg status",
        (1, 2, 80, "misspelt"),
        (5, 4, 15, "PENDING"),
        collector_id=1,
        collection_date=DAY,
    )
    return inputs(
        collector=[{"vehicle_capacity": 800}],
        client=[{}],
        waste_type=[{}],
        processing_plant=records("plant_id capacity", (1, 5000), (2, 600)),
        waste_collection=records("collection_id weight", (1, 300), (2, 100)),
        disposal=records(
            "disposal_id collection_id", (1, 1), (2, 1), (3, 2), status="Pending"
        ),
        collection_fragment=pickups,
        material_triple=records("s p o", ("a", "isA", "b"), ("a", "isa", None)),
    )


@pytest.fixture
def command(folder, warehouse):
    def run_cli(operation, table, *options, **assignments):
        set_args = (f"--set={name}={value}" for name, value in assignments.items())
        io_args = ["--input", folder, "--output", warehouse.folder]
        return cli.main([operation, table, *io_args, *options, *set_args])

    return run_cli


def stored(warehouse, table, *columns):
    return collect_sorted_rows(warehouse.table(table).read(), *columns)


def build_disposal_insert(spark, folder, plant_id):
    source_df = read_table(spark, folder, "disposal").filter("collection_id = 1")
    insert_df = source_df.selectExpr(
        "disposal_id + 10 AS disposal_id", "* EXCEPT (disposal_id, plant_id)"
    )
    return Insert("disposal", insert_df.selectExpr("*", f"{plant_id} AS plant_id"))


def test_vehicle_capacity_blocks_inserts_and_updates(command, warehouse, capsys):
    row = {
        "collector_id": 1,
        "client_id": 1,
        "type_id": 1,
        "date_collected": "'2024-05-01'",
    }
    assert (
        command("insert", "waste_collection", collection_id=77, weight=900, **row) == 1
    )
    captured = capsys.readouterr()
    assert "would break vehicle_capacity" in captured.err and "900.00" in captured.out
    assert command("update", "waste_collection", "--where=true", weight=400.01) == 1
    assert command("update", "waste_collection", "--where=true", weight=400) == 0
    assert stored(warehouse, "waste_collection", "weight") == [(400,), (400,)]


def test_disposals_decrement_plant_capacity_once_across_retries(
    spark, folder, warehouse, stopped_at
):
    capacity_violating_insert = build_disposal_insert(spark, folder, 2)
    assert (
        not execute(capacity_violating_insert, warehouse, folder, "full")
        .first()
        .applied
    )
    assert collect_sorted_rows(
        get_rejected_rows(warehouse, "full"), "disposal_id", "reasons"
    ) == [
        (11, ["plant_capacity"]),
        (12, ["plant_capacity"]),
    ]
    for table in ("processing_plant", STATEMENT_LOG_TABLE):
        with stopped_at(table):
            execute(build_disposal_insert(spark, folder, 1), warehouse, folder)
    assert (
        execute(build_disposal_insert(spark, folder, 1), warehouse, folder)
        .first()
        .rows_after
        == 5
    )
    assert stored(warehouse, "processing_plant", "plant_id", "capacity") == [
        (1, 4400),
        (2, 600),
    ]


def test_interrupted_cascade_delete_is_completed_by_next_statement(
    folder, warehouse, stopped_at
):
    with stopped_at("disposal", write=2):
        execute(Delete("waste_collection", "collection_id = 1"), warehouse, folder)
    execute(Update("client", {"city": "'Ashby'"}), warehouse, folder)
    assert stored(warehouse, "waste_collection", "collection_id") == [(2,)]
    assert stored(warehouse, "disposal", "disposal_id") == [(3,)]


def test_pickups_are_validated_against_stored_daily_limit(command, warehouse, capsys):
    update_args = ("update", "collection_fragment", "--where=collection_id = 2")
    assert command(*update_args, weight_kg=90) == 1
    assert "would break MAX_DAILY_WEIGHT_PER_COLLECTOR" in capsys.readouterr().err
    new_row = {
        "collection_id": 7,
        "collector_id": 1,
        "collection_date": f"'{DAY}'",
        "weight_kg": 5,
    }
    assert command("insert", "collection_fragment", **new_row) == 0
    assert cli.main(["rule", "--output", warehouse.folder, "--active", "N"]) == 0
    assert command(*update_args, weight_kg=90) == 0
    assert command("insert", "collection_fragment", **new_row, status="'lost'") == 1
    assert "would break chk_valid_status, pk_collection_id" in capsys.readouterr().err
    assert stored(
        warehouse, "collection_fragment", "arrival_no", "node", "weight_kg"
    ) == [
        (1, "x", 90),
        (5, "x", 15),
        (6, "B", 5),
    ]


def test_applied_disposal_statements_are_audited_once(
    spark, folder, warehouse, stopped_at
):
    def build_insert(*facilities):
        return Insert(
            "node_disposal", values_frame(spark, zip(facilities), "facility string")
        )

    assert not execute(build_insert("Yard", None), warehouse, folder).first().applied
    with stopped_at(STATEMENT_LOG_TABLE):
        execute(build_insert("Yard", "Yard", "Pit"), warehouse, folder)
    execute(build_insert("Yard", "Yard", "Pit"), warehouse, folder)
    execute(Delete("node_disposal", "facility = 'Dump'"), warehouse, folder)
    execute(Delete("node_disposal", "facility = 'Pit'"), warehouse, folder)
    execute(Update("material_triple", {"p": "'isA'"}), warehouse, folder)
    assert stored(warehouse, "node_disposal", "disposal_id") == [(2,), (3,)]
    audit_rows = stored(
        warehouse,
        NODE_AUDIT_TABLE,
        "audit_id",
        "operation_type",
        "bef_total",
        "aft_total",
    )
    assert audit_rows == [(1, "INSERT", 0, 3), (2, "DELETE", 3, 3), (3, "DELETE", 3, 2)]


def test_retried_insert_does_not_recompute_rows(spark, folder, warehouse):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def offset_id(value):
        udf_calls.add(1)
        return value + 10

    insert_df = read_table(spark, folder, "disposal").withColumns(
        {"disposal_id": offset_id("disposal_id"), "collection_id": col("disposal_id")}
    )
    ScriptRunner("load", warehouse, folder).run_and_retry(Insert("disposal", insert_df))
    rejected_rows = collect_sorted_rows(
        get_rejected_rows(warehouse, "load1"), "disposal_id", "reasons"
    )
    assert rejected_rows == [(13, ["fk_collection_id"])]
    assert stored(warehouse, "disposal", "disposal_id") == [
        (1,),
        (2,),
        (3,),
        (11,),
        (12,),
    ]
    # The first statement evaluates each of the three rows twice: for its digest and for its copy.
    assert udf_calls.value == 6
