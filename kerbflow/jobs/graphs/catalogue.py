"""Jobs on the material catalogues, stored as parent-child edges with null parents for roots.

The graph may contain nodes with multiple parents, duplicate edges and cycles. A path never visits
a node twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    lit,
)

from kerbflow.functions.measures import TOTAL, or_zero, total
from kerbflow.operators.bitmaps import member_bitmaps, member_counts, roll_up_bitmaps
from kerbflow.operators.graph import (
    cycle_members,
    descendant_totals,
    reachable_nodes,
    rooted_path_counts,
    rooted_paths,
)
from kerbflow.operators.joins import lookup
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_table

PATH_SEPARATOR = " -> "


def hierarchy_paths(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return every root-to-node catalogue path as an array for use in downstream jobs."""
    paths = rooted_paths(_read_edges(spark, data_dir))
    return paths.selectExpr("node AS node_id", "root AS root_id", "depth", "path")


def hierarchy_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the traversal's control totals as labelled strings. Duplicate edges add paths."""

    def format_metric(label: str, metric: Column) -> Column:
        return concat(lit(label), metric.cast("string"))

    edges = _read_edges(spark, data_dir)
    root_count = edges.filter("src IS NULL").agg(count_distinct("dst")).scalar()
    path_stats = (
        rooted_path_counts(edges)
        .agg(F.sum("paths"), F.max("steps"))
        .toDF("paths", "depth")
    )
    return path_stats.select(
        format_metric("Total hierarchy rows: ", or_zero("paths")).alias("validation"),
        format_metric("Max depth: ", col("depth")).alias("max_depth"),
        format_metric("Root nodes: ", root_count).alias("root_count"),
    )


def category_rollup(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each root-to-node catalogue path with the node's direct collection count.

    Identical paths from duplicate edges are collapsed into one row, with the count multiplied by
    the number of copies.
    """
    paths = rooted_paths(_read_edges(spark, data_dir))
    return lookup(
        paths, _aggregate_pickups_by_node(spark, data_dir), "node", "left"
    ).select(
        col("node").alias("node_id"),
        col("root").alias("root_id"),
        "depth",
        array_join("path", PATH_SEPARATOR).alias("hierarchy_path"),
        col("copies").alias("path_copies"),
        (col("copies") * or_zero("collections")).alias("collection_count"),
    )


def category_subtree_rollup(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Aggregate collections over each reachable catalogue node and all its descendants.

    Each descendant is counted once, even if multiple paths lead to it.
    """
    return descendant_totals(
        _read_edges(spark, data_dir), _aggregate_pickups_by_node(spark, data_dir)
    ).select(
        col("node").alias("node_id"),
        col("nodes").alias("subtree_nodes"),
        or_zero("collections").alias("collection_count"),
        or_zero("weight").cast(TOTAL).alias("total_weight"),
    )


def category_client_reach(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute exact distinct client counts for each reachable node and its subtree.

    Builds a client bitmap per waste type and merges the bitmaps up the hierarchy, which avoids
    joining each client to every ancestor category.
    """
    edges = _read_edges(spark, data_dir)
    pickups = read_table(spark, data_dir, "collection_fragment")
    bitmaps = snapshot(member_bitmaps(pickups, "waste_type", "client_id"))
    return (
        reachable_nodes(edges)
        .join(member_counts(bitmaps, "own_clients"), "node", "left")
        .join(
            member_counts(roll_up_bitmaps(bitmaps, edges), "subtree_clients"),
            "node",
            "left",
        )
        .withColumnRenamed("node", "node_id")
        .fillna(0)
    )


def hierarchy_unreachable_nodes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return nodes unreachable from any root, with the collection counts omitted from rollups."""
    edges = _read_edges(spark, data_dir)
    nodes = (
        edges.selectExpr("stack(2, dst, true, src, false) AS (node, is_child)")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(bool_or("is_child").alias("has_parent"))
    )
    return (
        nodes.join(reachable_nodes(edges), "node", "left_anti")
        .join(_aggregate_pickups_by_node(spark, data_dir), "node", "left")
        .select(
            col("node").alias("node_id"),
            "has_parent",
            or_zero("collections").alias("collection_count"),
        )
    )


def hierarchy_cycles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return catalogue nodes that are part of a cycle, so their edges can be fixed.

    Nodes in a strongly connected component share a ``cycle_group``, their minimum node ID.
    ``shortest_cycle`` is the number of edges in the shortest cycle through the node.
    """
    members = cycle_members(_read_edges(spark, data_dir))
    return members.toDF("node_id", "cycle_group", "group_size", "shortest_cycle")


def _read_edges(spark: SparkSession, data_dir: Folders) -> DataFrame:
    edges = read_table(spark, data_dir, "category_hier").filter("child_id IS NOT NULL")
    return edges.selectExpr("parent_id AS src", "child_id AS dst")


def _aggregate_pickups_by_node(spark: SparkSession, data_dir: Folders) -> DataFrame:
    return (
        read_table(spark, data_dir, "collection_fragment")
        .groupBy(col("waste_type").alias("node"))
        .agg(
            count("collection_id").alias("collections"),
            total("weight_kg").alias("weight"),
        )
    )
