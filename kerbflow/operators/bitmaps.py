"""Exact distinct counts rolled up a hierarchy using mergeable bitmaps.

An integer set is stored as Spark bitmaps, one per non-empty bucket of 32,768 consecutive values.
A large set therefore spans many small rows, so hot nodes cannot skew the merge aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
)

from kerbflow.functions.measures import or_zero
from kerbflow.operators.joins import expand
from kerbflow.operators.walks import (
    STRIDE_GROWTH,
    distinct_edges,
    join_ends,
    join_size,
    meet,
)
from kerbflow.sources.scratch import IterationSnapshots


def member_bitmaps(df: DataFrame, node_col: str, member_col: str) -> DataFrame:
    """Encode each node's distinct, non-null integer members as ``(node, bucket, bitmap)`` rows."""
    return (
        df.dropna(subset=[node_col, member_col])
        .groupBy(
            col(node_col).alias("node"),
            bitmap_bucket_number(member_col).alias("bucket"),
        )
        .agg(bitmap_construct_agg(bitmap_bit_position(member_col)).alias("bitmap"))
    )


def member_counts(bitmaps: DataFrame, output_col: str) -> DataFrame:
    """Return the distinct member count of each non-empty ``node``."""
    return bitmaps.groupBy("node").agg(F.sum(bitmap_count("bitmap")).alias(output_col))


def roll_up_bitmaps(bitmaps: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge each node's bitmaps with those of all nodes reachable via ``(src, dst)`` edges.

    Each iteration merges in the sets of descendants exactly one stride away, then doubles the
    stride unless that would produce too many paths. Merging is idempotent, so diamonds and cycles
    need no special handling. The result has converged once an iteration adds no members.
    """
    bitmap_snapshots = IterationSnapshots()
    path_snapshots = IterationSnapshots()
    paths = path_snapshots.keep(distinct_edges(edges.filter("src <> dst")))
    cardinality = _total_cardinality(bitmaps)
    max_matches = None
    while (size := join_size(paths, paths)).onward:
        inherited = expand(bitmaps.withColumnRenamed("node", "dst"), paths, "dst")
        combined = bitmaps.unionByName(
            inherited.selectExpr("src AS node", "bucket", "bitmap")
        )
        merged = combined.groupBy("node", "bucket").agg(
            bitmap_or_agg("bitmap").alias("bitmap")
        )
        bitmaps = bitmap_snapshots.keep(merged)
        previous_cardinality = cardinality
        if (cardinality := _total_cardinality(bitmaps)) == previous_cardinality:
            break
        max_matches = max_matches or STRIDE_GROWTH * size.onward
        if size.matches <= max_matches:
            paths = path_snapshots.keep(join_ends(meet(paths, paths, size)).distinct())
    return bitmaps


def _total_cardinality(bitmaps: DataFrame) -> int:
    return bitmaps.agg(or_zero(F.sum(bitmap_count("bitmap")))).first()[0]
