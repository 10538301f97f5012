import pytest

from kerbflow.jobs.storage.colocation import (
    get_colocated_collections,
    colocated_disposals,
)
from kerbflow.sources.warehouse import Warehouse
from tests.support import configured, get_physical_plan, records, collect_sorted_rows

DISPOSALS = [(key, key % 25 - 2) for key in range(50)] + [
    (key, 7) for key in range(50, 100)
]
MATCHED_ROWS = [
    (key, collection, collection) for key, collection in DISPOSALS if collection < 20
]


@pytest.fixture
def folder(inputs):
    return inputs(
        waste_collection=records(
            "collection_id weight", *((key, key) for key in range(-3, 20))
        ),
        disposal=records("disposal_id collection_id", *DISPOSALS),
    )


def drop_catalog_tables(spark):
    for table in spark.catalog.listTables(pattern="colocated_collection_*"):
        spark.sql(f"DROP TABLE {table.name}")


def test_new_session_joins_and_aggregates_without_shuffle(spark, folder, tmp_path):
    output_path = str(tmp_path / "it's 100%")
    assert "Exchange" not in get_physical_plan(
        colocated_disposals(spark, folder, output_path, buckets=3)
    )
    drop_catalog_tables(spark)
    colocated = get_colocated_collections(Warehouse(spark, output_path))
    assert "Exchange" not in get_physical_plan(
        colocated.joined("left").groupBy("collection_id").count()
    )
    assert (
        collect_sorted_rows(
            colocated.joined(), "disposal_id", "collection_id", "weight"
        )
        == MATCHED_ROWS
    )
    assert set(
        collect_sorted_rows(
            colocated.joined("left_anti", fragment="A"), "collection_id"
        )
    ) == {(20,), (22,)}
    with configured(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        single_key_df = colocated.read("child").filter("collection_id = 3")
        assert "SelectedBucketsCount: 1 out of 3" in get_physical_plan(single_key_df)


def test_hot_key_is_excluded_from_bucketed_table(spark, folder, warehouse, as_if_large):
    colocated_disposals(spark, folder, warehouse.folder)
    drop_catalog_tables(spark)
    colocated = get_colocated_collections(warehouse)
    assert (
        collect_sorted_rows(
            colocated.joined(), "disposal_id", "collection_id", "weight"
        )
        == MATCHED_ROWS
    )
    (bucketed_table,) = spark.catalog.listTables(pattern="colocated_collection_child_*")
    assert (
        spark.table(bucketed_table.name).count(),
        colocated.read("child").count(),
    ) == (48, 100)


def test_interrupted_write_preserves_previous_colocated_tables(
    spark, folder, inputs, warehouse, stopped_at
):
    colocated_disposals(spark, folder, warehouse.folder)
    with stopped_at("colocated_collection_layout"):
        colocated_disposals(spark, inputs(), warehouse.folder)
    assert get_colocated_collections(warehouse).joined().count() == len(MATCHED_ROWS)
