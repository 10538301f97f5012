"""Row updates and schema changes on stored tables."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow.functions.measures import AMOUNT, TOTAL
from kerbflow.operators.changes import (
    add_column,
    last_per_key,
    update_from,
    update_where,
)
from kerbflow.rules import PERIOD_END
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_table, read_tables
from kerbflow.sources.warehouse import Warehouse

DEFAULT_VEHICLE_CAPACITY = "1000.00"


def update_pickups(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None,
    condition: Column,
    values: Mapping[str, Any],
) -> DataFrame:
    """Set ``values`` (literals or expressions) on the matching pickups and write the table.

    Returns all pickups with an ``updated`` flag.
    """
    pickups = read_table(spark, data_dir, "collection_fragment")
    updated_df = update_where(pickups, condition, values)
    Warehouse(spark, output_dir).table("collection_fragment").replace(
        updated_df.drop("updated")
    )
    return updated_df


def stale_pickup_update(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    as_of: date = PERIOD_END,
) -> DataFrame:
    """Cancel scheduled pickups with a collection date before ``as_of``."""
    is_overdue = (col("status") == "SCHEDULED") & (col("collection_date") < as_of)
    pickups = update_pickups(
        spark, data_dir, output_dir, is_overdue, {"status": "CANCELLED"}
    )
    return pickups.select(
        "arrival_no", "collection_id", "collection_date", "status", "updated"
    )


def collection_weight_corrections(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Apply each collection's latest positive weight correction and return a change report."""
    collections, changes = read_tables(
        spark, data_dir, "waste_collection", "collection_change"
    )
    updates = changes.filter(
        "op = 'UPDATE' AND collection_id IS NOT NULL AND weight > 0"
    )
    updates = updates.select("collection_id", "change_id", "weight")
    corrections = snapshot(last_per_key(updates, ["collection_id"], "change_id"))
    corrected_df = update_from(
        collections, corrections.drop("change_id"), "collection_id"
    )
    old_weights = collections.selectExpr("collection_id", "weight AS old_weight")
    report = corrections.join(old_weights, "collection_id").select(
        "collection_id",
        "change_id",
        "old_weight",
        col("weight").alias("new_weight"),
        (col("weight") - col("old_weight")).cast(TOTAL).alias("weight_delta"),
    )
    tables = {"waste_collection": corrected_df, "weight_correction": report}
    return Warehouse(spark, output_dir).replace_all(tables)["weight_correction"]


def add_vehicle_capacity(
    collectors: DataFrame, capacities: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Add ``vehicle_capacity`` to a collector table that lacks it, and write the table.

    Rows are backfilled with the default, then updated with the non-null values in ``capacities``.
    The default is stored with the table, for later inserts that omit the column.
    """
    backfilled_df = add_column(
        collectors, "vehicle_capacity", AMOUNT, DEFAULT_VEHICLE_CAPACITY
    )
    updates = capacities.select("collector_id", "vehicle_capacity").dropna()
    return warehouse.table("collector").replace(
        update_from(backfilled_df, updates, "collector_id")
    )
