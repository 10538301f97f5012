"""Co-located storage of collections and their disposals, for shuffle-free joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from kerbflow.functions.fragments import assign_node
from kerbflow.operators.skew import get_shuffle_partitions
from kerbflow.sources.colocated import ColocatedTables
from kerbflow.sources.tables import Folders, read_tables
from kerbflow.sources.warehouse import Warehouse


def get_colocated_collections(warehouse: Warehouse) -> ColocatedTables:
    """Return the co-located collections (parent) and disposals (child), partitioned by ``node``."""
    return ColocatedTables(warehouse, "colocated_collection", "collection_id", "node")


def colocated_disposals(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Write each disposal to the same node and bucket as its collection, then join the tables.

    The tables are shuffled once, on write. Later joins through ``get_colocated_collections``
    are bucketed joins. ``buckets`` defaults to the number of shuffle partitions. Returns the
    disposals that match a collection, with the weight and the days since pickup.
    """
    tables = read_tables(spark, data_dir, "waste_collection", "disposal")
    colocated_tables = get_colocated_collections(Warehouse(spark, output_dir))
    dfs_with_node = (df.withColumn("node", assign_node()) for df in tables)
    colocated_tables.replace(
        *dfs_with_node, get_shuffle_partitions(spark) if buckets is None else buckets
    )
    return colocated_tables.joined().select(
        "disposal_id",
        "collection_id",
        "node",
        "collector_id",
        "plant_id",
        "status",
        "weight",
        datediff("date_processed", "date_collected").alias("lag_days"),
    )
