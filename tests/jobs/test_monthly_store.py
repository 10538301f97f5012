from datetime import date
from pathlib import Path

import pytest

from kerbflow import cli
from kerbflow.errors import ConfigurationError, ConstraintViolationError
from kerbflow.jobs.changes.statements import Delete, Update
from kerbflow.jobs.storage.months import (
    MONTHLY_TABLE,
    execute_partitioned_statement,
    get_monthly_store,
)
from kerbflow.sources.warehouse import Warehouse
from tests.support import get_physical_plan, records, collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
ROWS = [
    (1, date(2024, 1, 31), 10),
    (2, FEBRUARY, 20),
    (3, date(2024, 2, 29), -5),
    (4, MARCH, 40),
]
ADD_ONE_DAY_UPDATE = Update(
    MONTHLY_TABLE, {"date_collected": "date_collected + 1"}, "collection_id < 3"
)


@pytest.fixture
def folder(inputs):
    return inputs(
        waste_collection=records("collection_id date_collected weight", *ROWS)
    )


def test_single_row_update_writes_one_partition_and_preserves_existing_files(
    spark, folder, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "100% [new]"))

    def list_files():
        paths = Path(warehouse.folder, MONTHLY_TABLE).rglob("*.parquet")
        return {(path, path.stat().st_mtime_ns) for path in paths}

    store = get_monthly_store(warehouse, folder)
    files_before = list_files()
    report_df = execute_partitioned_statement(
        Update(MONTHLY_TABLE, {"weight": "7"}, "collection_id = 3"), store
    )
    assert collect_sorted_rows(report_df) == [
        (JANUARY, 0, 1, 10, False),
        (FEBRUARY, 1, 2, 27, True),
        (MARCH, 0, 1, 40, False),
    ]
    assert files_before < list_files()
    assert {path.parent.name for path, _ in list_files() - files_before} == {
        "month_start=2024-02-01"
    }
    march_df = store.read().filter("month_start = DATE '2024-03-01'")
    assert "PartitionFilters: [isnotnull(month_start" in get_physical_plan(march_df)
    assert collect_sorted_rows(march_df) == collect_sorted_rows(
        store.read(only={"2024-03-01"})
    )


def test_interrupted_cross_partition_update_is_atomic_and_idempotent(
    folder, warehouse, stopped_at
):
    store = get_monthly_store(warehouse, folder)
    with stopped_at(f"{MONTHLY_TABLE}_location"):
        execute_partitioned_statement(ADD_ONE_DAY_UPDATE, store, "move")
    assert (
        collect_sorted_rows(store.read(), "collection_id", "date_collected", "weight")
        == ROWS
    )
    for _ in range(2):
        report_df = execute_partitioned_statement(
            ADD_ONE_DAY_UPDATE, get_monthly_store(warehouse, folder), "move"
        )
        assert collect_sorted_rows(report_df)[:2] == [
            (JANUARY, 1, 0, 0, True),
            (FEBRUARY, 1, 3, 25, True),
        ]
    assert sorted(store.locations()) == ["2024-02-01", "2024-03-01"]
    with pytest.raises(ConfigurationError, match="move has already run"):
        execute_partitioned_statement(Delete(MONTHLY_TABLE), store, "move")
    with pytest.raises(ConstraintViolationError, match="without a month_start"):
        execute_partitioned_statement(
            Update(MONTHLY_TABLE, {"date_collected": "NULL"}), store
        )
    assert store.read().count() == len(ROWS)


def test_cli_inserts_after_deleting_all_rows(folder, warehouse):
    def run_cli(operation, *options):
        folder_args = ["--input", folder, "--output", warehouse.folder]
        assert cli.main([operation, MONTHLY_TABLE, *folder_args, *options]) == 0

    run_cli("delete", "--where", "true")
    run_cli(
        "insert",
        "--set",
        "collection_id=9",
        "--set",
        "date_collected=DATE '2024-01-02'",
    )
    stored_df = get_monthly_store(warehouse).read()
    assert collect_sorted_rows(stored_df, "collection_id", "month_start") == [
        (9, JANUARY)
    ]
