"""Merge a change data capture (CDC) feed into a table, applying the latest change per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from kerbflow.jobs.views import NODE_DISPOSAL_COLUMNS, NODE_DISPOSALS_TABLE
from kerbflow.operators.changes import last_per_key, merge
from kerbflow.operators.constraints import quarantine
from kerbflow.operators.frames import union_all
from kerbflow.rules import CHANGE_CHECKS
from kerbflow.schemas import get_column_names
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import (
    Folders,
    find_table_folder,
    read_raw_table,
    read_table,
    read_tables,
)
from kerbflow.sources.warehouse import Warehouse

# Tracks the latest applied change per collection. Stored alongside the merged table.
MERGED_CHANGES_TABLE = "merged_change"

_QUARANTINE_TABLE = "collection_change_quarantine"


def deciding_changes(usable: DataFrame) -> DataFrame:
    """Return each collection's latest change. Deletes stay as tombstones to block stale changes."""
    changes = usable.select("change_id", "op", *get_column_names("waste_collection"))
    return last_per_key(changes, ["collection_id"], "change_id")


def merge_collection_changes(
    collections: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Merge the latest changes into the collections and set ``last_change_id`` (null if none).

    Changes that are not newer than a collection's existing ``last_change_id`` are ignored.
    """
    if "last_change_id" in collections.columns:
        last_applied = collections.select("collection_id", "last_change_id").dropna()
        joined = latest_changes.join(last_applied, "collection_id", "left")
        latest_changes = joined.filter("(change_id <= last_change_id) IS NOT TRUE")
    else:
        collections = collections.withColumn("last_change_id", lit(None).cast("bigint"))
    changes = latest_changes.withColumn("last_change_id", col("change_id"))
    return merge(collections, changes, "collection_id", col("op") == "DELETE")


def collection_merge(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed of inserts, updates and deletes into the collections.

    Incomplete changes are quarantined. Foreign keys and capacities are not checked. The latest
    change per collection is stored alongside the table, so the feed can be split into arbitrary
    batches and merged in any order: an older change never overwrites a newer one or restores a
    deleted row.
    """
    collections, changes = read_tables(
        spark, data_dir, "waste_collection", "collection_change"
    )
    source = find_table_folder(spark, data_dir, "waste_collection")
    if (
        "last_change_id"
        in (raw_df := read_raw_table(spark, source, "waste_collection")).columns
    ):
        collections = raw_df.select(*collections.columns, "last_change_id")
    warehouse = Warehouse(spark, output_dir)

    def read_existing(name: str, *folders: str) -> list[DataFrame]:
        table_folders = {
            find_table_folder(spark, folder, name) for folder in folders
        } - {None}
        return [read_raw_table(spark, folder, name) for folder in table_folders]

    valid, invalid = quarantine(changes, CHANGE_CHECKS)
    batches = [
        deciding_changes(valid),
        *read_existing(MERGED_CHANGES_TABLE, source, warehouse.folder),
    ]
    latest_changes = pending = snapshot(deciding_changes(union_all(batches)))
    for applied in read_existing(MERGED_CHANGES_TABLE, source):
        pending = pending.join(applied.select("change_id"), "change_id", "left_anti")
    # Write the table first, since a change that is recorded as merged is not applied again.
    merged = warehouse.table("waste_collection").replace(
        merge_collection_changes(collections, pending)
    )
    quarantined = union_all(
        [invalid, *read_existing(_QUARANTINE_TABLE, warehouse.folder)]
    ).distinct()
    warehouse.replace_all(
        {MERGED_CHANGES_TABLE: latest_changes, _QUARANTINE_TABLE: quarantined}
    )
    return merged


def disposal_log_replay(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the node disposal table from its log, with last log id and version count per row."""
    entries = (
        read_table(spark, data_dir, "disposal_log")
        .filter("disposal_id IS NOT NULL")
        .select(*NODE_DISPOSAL_COLUMNS, col("log_id").alias("last_log_id"), "op")
        .distinct()
    )
    latest = last_per_key(
        entries, ["disposal_id"], "last_log_id", count("*").alias("versions")
    )
    current_disposals = latest.filter("op <> 'DELETE'").drop("op")
    return (
        Warehouse(spark, output_dir)
        .table(NODE_DISPOSALS_TABLE)
        .replace(current_disposals)
    )
