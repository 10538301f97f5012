"""Views over the raw feeds, shared by several jobs.

The change feed and the disposal log have at-least-once delivery. Rows with the same id are exact
duplicates, so ``distinct`` removes them, with map-side deduplication before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow.functions.measures import AMOUNT
from kerbflow.operators.changes import last_per_key
from kerbflow.sources.tables import (
    Folders,
    find_table_folder,
    read_raw_table,
    read_table,
)

NODE_DISPOSALS_TABLE = "node_disposal"
NODE_DISPOSAL_COLUMNS = (
    "disposal_id",
    "collection_id",
    "disposal_date",
    "disposal_method",
    "facility",
)


def get_change_requests(changes: DataFrame, *ops: str) -> DataFrame:
    """Return the deduplicated change requests for the given operation types."""
    return changes.filter(col("op").isin(*ops)).distinct()


def get_inserted_disposals(disposal_log: DataFrame) -> DataFrame:
    """Return the deduplicated disposals as inserted on the nodes, each with its ``log_id``."""
    inserts = disposal_log.filter("op = 'INSERT' AND disposal_id IS NOT NULL")
    return inserts.select("log_id", *NODE_DISPOSAL_COLUMNS).distinct()


def get_current_disposals(disposal_log: DataFrame) -> DataFrame:
    """Reconstruct the current state of the node disposal table from its change log."""
    changes = disposal_log.filter("disposal_id IS NOT NULL").select(
        "log_id", "op", *NODE_DISPOSAL_COLUMNS
    )
    latest = last_per_key(changes, ["disposal_id"], "log_id")
    return latest.filter("op <> 'DELETE'").select(*NODE_DISPOSAL_COLUMNS)


def read_node_disposals(spark: SparkSession, folders: Folders) -> DataFrame:
    """Read the materialized node disposal table, or rebuild it if the log is found first."""
    folder = find_table_folder(spark, folders, NODE_DISPOSALS_TABLE, "disposal_log")
    if folder and find_table_folder(spark, folder, NODE_DISPOSALS_TABLE):
        return read_raw_table(spark, folder, NODE_DISPOSALS_TABLE).select(
            *NODE_DISPOSAL_COLUMNS
        )
    return get_current_disposals(read_table(spark, folders, "disposal_log"))


def transactions(orders: DataFrame) -> DataFrame:
    """Map orders to the transaction schema. The amount is null if the price cannot be cast."""
    return orders.select(
        col("o_orderkey").alias("transaction_id"),
        col("o_custkey").alias("client_id"),
        col("o_totalprice").try_cast(AMOUNT).alias("amount"),
        col("o_orderdate").cast("date").alias("transaction_date"),
        col("o_orderstatus").alias("status"),
    )
