import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbflow.errors import ConstraintViolationError
from kerbflow.jobs.audit.trail import disposal_audit_trail
from kerbflow.jobs.changes import deletes, inserts, merges, updates
from kerbflow.jobs.quality.reconcile import orphan_recovery
from kerbflow.sources.tables import read_table
from kerbflow.sources.values import values_frame
from kerbflow.sources.warehouse import Warehouse
from tests.support import records, collect_sorted_rows, sample_folder


@pytest.fixture(scope="module")
def sample():
    return sample_folder("sf0.001")


def test_insert_ignore_is_idempotent(spark, sample, warehouse):
    appended = inserts.collection_insert_ignore(spark, sample, warehouse.folder).drop(
        "change_id"
    )
    assert inserts.collection_insert_ignore(spark, sample, warehouse.folder).isEmpty()
    expected = read_table(spark, sample, "waste_collection").unionByName(appended)
    assert collect_sorted_rows(
        warehouse.table("waste_collection").read()
    ) == collect_sorted_rows(expected)


def test_serial_insert_continues_from_max_id(spark, inputs, warehouse):
    def insert_disposals(*log_ids):
        log = records("log_id", *zip(log_ids), op="INSERT", disposal_id=1)
        result = inserts.disposal_insert_serial(
            spark, inputs(disposal_log=log), warehouse.folder
        )
        return collect_sorted_rows(result, "new_disposal_id", "log_id")

    assert insert_disposals(30, 10, 10) == [(1, 10), (2, 30)]
    assert insert_disposals(30, 40, 20) == [(1, 10), (2, 30), (3, 20), (4, 40)]


def test_column_default_is_persisted_with_table(spark, warehouse):
    collectors = values_frame(spark, [(1,), (2,)], "collector_id bigint")
    known_capacities = spark.sql("SELECT 2L AS collector_id, 800 AS vehicle_capacity")
    updates.add_vehicle_capacity(collectors, known_capacities, warehouse)
    table = Warehouse(spark, warehouse.folder).table("collector")
    inserts.insert_into(table, spark.sql("SELECT 3 AS collector_id"))
    inserts.insert_into(
        table, spark.sql("SELECT 4 AS collector_id, NULL AS vehicle_capacity")
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 1000),
        (2, 800),
        (3, 1000),
        (4, None),
    ]


def test_stale_pickup_update_is_idempotent(spark, sample, warehouse):
    first = updates.stale_pickup_update(spark, sample, warehouse.folder)
    second = updates.stale_pickup_update(spark, warehouse.folder, warehouse.folder)
    assert not first.filter("updated").isEmpty() and second.filter("updated").isEmpty()
    assert collect_sorted_rows(first.drop("updated")) == collect_sorted_rows(
        second.drop("updated")
    )


def test_total_weight_changes_by_sum_of_corrections(spark, sample, warehouse):
    corrections = updates.collection_weight_corrections(spark, sample, warehouse.folder)
    before, after = (
        read_table(spark, folder, "waste_collection").agg(F.sum("weight")).first()[0]
        for folder in (sample, warehouse.folder)
    )
    assert after - before == corrections.agg(F.sum("weight_delta")).first()[0] != 0


def test_merge_is_idempotent(spark, sample, warehouse):
    first = collect_sorted_rows(
        merges.collection_merge(spark, sample, warehouse.folder)
    )
    second = merges.collection_merge(
        spark, [warehouse.folder, sample], warehouse.folder
    )
    assert collect_sorted_rows(second) == first
    assert not warehouse.table("collection_change_quarantine").read().isEmpty()


def test_in_place_cascade_delete_recovers_from_partial_write(
    spark, inputs, warehouse, stopped_at
):
    folder = inputs(
        waste_collection=records("collection_id", (1,), (2,)),
        disposal=records(
            "disposal_id collection_id", (10, 1), (11, 1), (12, 2), (13, 3)
        ),
        collection_change=records(
            "change_id collection_id", (1, 1), (2, 3), op="DELETE"
        ),
    )
    with stopped_at("waste_collection"):
        deletes.collection_delete_cascade(
            spark, [warehouse.folder, folder], warehouse.folder
        )
    deletes.collection_delete_cascade(
        spark, [warehouse.folder, folder], warehouse.folder
    )
    assert collect_sorted_rows(
        warehouse.table("waste_collection").read(), "collection_id"
    ) == [(2,)]
    assert collect_sorted_rows(warehouse.table("disposal").read(), "disposal_id") == [
        (12,),
        (13,),
    ]


def test_delete_with_referenced_parent_fails_atomically(spark, inputs, warehouse):
    folder = inputs(
        client=records("client_id", (1,), (2,)), waste_collection=[{"client_id": 1}]
    )
    key = col("client_id")
    with pytest.raises(ConstraintViolationError, match="client_id 1"):
        deletes.delete_parents(spark, folder, warehouse.folder, "client", key > 0)
    assert warehouse.table_names() == []
    deletes.delete_parents(spark, folder, warehouse.folder, "client", key > 1)
    assert collect_sorted_rows(warehouse.table("client").read(), "client_id") == [(1,)]


def test_orphan_recovery_writes_same_tables_on_retry(
    spark, inputs, warehouse, stopped_at
):
    folder = inputs(
        collection_fragment=records(
            "arrival_no collection_id", (1, 1), (2, 2), (3, None)
        ),
        disposal_log=records(
            "log_id disposal_id collection_id", (1, 1, 1), (2, 2, 9), op="INSERT"
        ),
    )
    with stopped_at("node_disposal"):
        orphan_recovery(spark, folder, warehouse.folder)
    orphan_recovery(spark, folder, warehouse.folder)
    assert collect_sorted_rows(
        warehouse.table("collection_fragment").read(), "arrival_no"
    ) == [(1,), (3,)]
    assert collect_sorted_rows(
        warehouse.table("node_disposal").read(), "disposal_id"
    ) == [(1,)]


@pytest.mark.parametrize("start", [0, 3], ids=["whole log", "only the new part"])
def test_audit_resumes_after_trailing_unaudited_rows(
    spark, inputs, warehouse, stopped_at, start
):
    log = records(
        "log_id statement_id op audited disposal_id",
        (1, 1, "INSERT", True, 1),
        (2, 1, "INSERT", True, 2),
        (3, 2, "INSERT", False, 3),
        (4, 3, "UPDATE", True, None),
        (5, 4, "DELETE", True, 1),
    )
    with stopped_at("disposal_audit"):
        disposal_audit_trail(spark, inputs(disposal_log=log[:3]), warehouse.folder)
    trail = disposal_audit_trail(
        spark, inputs(disposal_log=log[start:]), warehouse.folder
    )
    assert collect_sorted_rows(
        trail, "audit_id", "bef_total", "aft_total", "rows_affected"
    ) == [
        (1, None, 2, 2),
        (2, 2, 3, 0),
        (3, 3, 2, 1),
    ]
