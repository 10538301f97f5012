"""Jobs on the collector reporting hierarchy.

Collectors in or below a cycle, or below a missing leader, are not assigned to any team.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, size

from kerbflow.functions.measures import TOTAL, or_zero, total
from kerbflow.jobs.graphs.catalogue import PATH_SEPARATOR
from kerbflow.operators.graph import reachable_nodes, tree_paths
from kerbflow.operators.intervals import interval_totals, tree_intervals
from kerbflow.sources.scratch import temporary_snapshots
from kerbflow.sources.tables import Folders, read_table, read_tables
from kerbflow.sources.warehouse import Warehouse

TEAM_INDEX_TABLE = "team_interval"


def team_rollup(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each collector's reporting path with their individual pickup count and weight."""
    collectors, pickups = read_tables(
        spark, data_dir, "collector", "collection_fragment"
    )
    collector_totals = pickups.groupBy("collector_id").agg(
        count("collection_id").alias("collections"), total("weight_kg").alias("weight")
    )
    formatted_path = array_join(col("path").cast("array<string>"), PATH_SEPARATOR)
    return (
        _build_reporting_paths(collectors)
        .join(collector_totals, "collector_id", "left")
        .select(
            "collector_id",
            col("path")[0].alias("root_leader"),
            (size("path") - 1).alias("depth"),
            formatted_path.alias("team_hierarchy"),
            or_zero("collections").alias("managed_collections"),
            or_zero("weight").alias("total_managed_weight"),
        )
    )


def team_subtree_rollup(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Aggregate collections over each leader and all their direct and indirect reports."""
    collectors, collections = read_tables(
        spark, data_dir, "collector", "waste_collection"
    )
    collector_totals = _aggregate_by_collector(collections).toDF(
        "collector_id", "team_collections", "team_weight"
    )
    totals = compute_team_totals(_build_interval_index(collectors), collector_totals)
    return totals.withColumn("team_weight", col("team_weight").cast(TOTAL))


def team_interval_index(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Build a nested-set index that maps each team, at any depth, to a range of positions.

    Collectors are numbered in preorder, with siblings sorted by ascending ID. A collector is in a
    leader's team if and only if their ``first_position`` is within the leader's interval. The index
    is written to ``team_interval``, so ``compute_team_totals`` can sum any metric without
    enumerating paths.
    """
    collectors = read_table(spark, data_dir, "collector")
    with temporary_snapshots(spark):
        return (
            Warehouse(spark, output_dir)
            .table(TEAM_INDEX_TABLE)
            .replace(_build_interval_index(collectors))
        )


def compute_team_totals(index: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute ``team_size`` and the team total of each metric for every collector in ``index``.

    ``metrics`` has a ``collector_id`` and numeric columns, with any number of rows per collector.
    """
    intervals = index.select("collector_id", "first_position", "last_position")
    node_metrics = metrics.withColumnRenamed("collector_id", "node")
    totals = interval_totals(intervals.toDF("node", "first", "last"), node_metrics)
    return totals.toDF("collector_id", "team_size", *totals.columns[2:])


def team_unreachable_collectors(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return collectors without a team, with the collection totals omitted from team rollups."""
    collectors, collections = read_tables(
        spark, data_dir, "collector", "waste_collection"
    )
    reachable_ids = reachable_nodes(_get_reporting_edges(collectors)).toDF(
        "collector_id"
    )
    return (
        collectors.join(reachable_ids, "collector_id", "left_anti")
        .join(_aggregate_by_collector(collections), "collector_id", "left")
        .select(
            "collector_id",
            "parent_id",
            or_zero("collections").alias("collection_count"),
            or_zero("weight").alias("total_weight"),
        )
    )


def _get_reporting_edges(collectors: DataFrame) -> DataFrame:
    return collectors.selectExpr("parent_id AS src", "collector_id AS dst")


def _build_interval_index(collectors: DataFrame) -> DataFrame:
    intervals = tree_intervals(_get_reporting_edges(collectors))
    return intervals.toDF(
        "collector_id", "root_leader", "depth", "first_position", "last_position"
    )


def _build_reporting_paths(collectors: DataFrame) -> DataFrame:
    return tree_paths(_get_reporting_edges(collectors)).withColumnRenamed(
        "node", "collector_id"
    )


def _aggregate_by_collector(collections: DataFrame) -> DataFrame:
    return collections.groupBy("collector_id").agg(
        count("*").alias("collections"), total("weight").alias("weight")
    )
