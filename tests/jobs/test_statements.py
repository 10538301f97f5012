import pytest

from kerbflow import cli
from kerbflow.errors import ConfigurationError
from kerbflow.jobs.changes.statements import (
    STATEMENT_LOG_TABLE,
    Delete,
    Insert,
    Update,
    execute,
)
from tests.support import records, collect_sorted_rows


@pytest.fixture
def folder(inputs):
    return inputs(
        collector=records("collector_id vehicle_no", (1, "V1"), (2, "V2")),
        client=[{}],
        waste_type=[{}],
        waste_collection=[{"weight": 10}],
    )


@pytest.mark.parametrize(
    "statement, broken",
    [
        (
            Update("collector", {"vehicle_no": "'V1'"}, "collector_id = 2"),
            ["unique_vehicle_no"],
        ),
        (
            Update("collector", {"collector_id": "-collector_id"}),
            ["collector_id_still_referenced"],
        ),
        (
            Update("collector", {"vehicle_capacity": "1e12"}),
            ["vehicle_capacity_fits_type"],
        ),
        (
            Update(
                "waste_collection",
                {"weight": "-weight", "client_id": "9", "type_id": "NULL"},
            ),
            ["type_id_required", "chk_weight_positive", "fk_client_id"],
        ),
        (Delete("collector"), ["collector_id_still_referenced"]),
    ],
)
def test_rejected_statement_reports_violations_and_leaves_table_unchanged(
    spark, folder, warehouse, statement, broken
):
    result = execute(statement, warehouse, folder).first()
    assert (result.applied, result.broken_constraints) == (False, broken)
    original_df = spark.read.parquet(f"{folder}/{statement.table}.parquet")
    assert collect_sorted_rows(
        warehouse.table(statement.table).read()
    ) == collect_sorted_rows(original_df)


def test_duplicate_key_rejects_entire_insert(spark, folder, warehouse):
    clients_df = spark.read.parquet(f"{folder}/client.parquet")
    insert_df = clients_df.selectExpr(
        "explode(array(1, 2, 3, 3)) AS client_id", "* EXCEPT (client_id)"
    )
    result = execute(Insert("client", insert_df), warehouse, folder).first()
    assert (result.matched_rows, result.violating_rows, result.rows_after) == (4, 3, 1)


@pytest.mark.parametrize("stop", [("waste_collection", 2), (STATEMENT_LOG_TABLE, 1)])
def test_interrupted_statement_is_applied_once_on_retry(
    folder, warehouse, stopped_at, stop
):
    weight_update = Update("waste_collection", {"weight": "2 * weight"})
    with stopped_at(*stop):
        execute(weight_update, warehouse, folder)
    assert execute(weight_update, warehouse, folder).first().total_after == 20


def test_label_acts_as_idempotency_key(folder, warehouse):
    weight_update = Update("waste_collection", {"weight": "2 * weight"})
    for _ in range(2):
        assert (
            execute(weight_update, warehouse, folder, "reweigh").first().total_after
            == 20
        )
    with pytest.raises(ConfigurationError, match="has already run as: UPDATE"):
        execute(Delete("waste_collection"), warehouse, folder, "reweigh")


def test_cli_insert_update_and_delete(folder, warehouse, capsys):
    def run_cli(operation, *options):
        io_args = ["--input", folder, "--output", warehouse.folder]
        return cli.main([operation, "collector", *io_args, *options])

    assignments = "collector_id=3 full_name='Cy' area_zone='West' contact='none' vehicle_no='V3'".split()
    assert (
        run_cli("insert", *(f"--set={assignment}" for assignment in assignments)) == 0
    )
    assert (
        run_cli(
            "update", "--set", "vehicle_capacity = 50 * collector_id", "--where", "true"
        )
        == 0
    )
    assert run_cli("delete", "--where", "collector_id < 3") == 1
    assert (
        "1 of 2 rows would break collector_id_still_referenced"
        in capsys.readouterr().err
    )
    assert run_cli("delete", "--where", "collector_id < 3 AND NOT referenced") == 0
    collectors_df = warehouse.table("collector").read()
    assert collect_sorted_rows(collectors_df, "collector_id", "vehicle_capacity") == [
        (1, 50),
        (3, 150),
    ]
