"""Preorder numbering of a forest, so that each subtree is a contiguous interval of positions.

A tree's Euler tour enters each node, visits its children in order and exits it. Each step's
predecessor depends only on the node's parent, siblings and children. The resulting linked list is
ranked by pointer jumping, which doubles the distance covered on each iteration. At any tree depth,
no DataFrame has more than two rows per node, and the iteration count is logarithmic in tree size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from kerbflow.functions.measures import or_zero
from kerbflow.operators.joins import lookup
from kerbflow.operators.ordering import (
    with_running_totals,
    with_previous,
    with_row_number,
)
from kerbflow.sources.scratch import IterationSnapshots, snapshot

# A subtree's total is the difference of two large sums, so floating point would lose precision.
_FLOAT_DECIMAL_TYPE = "decimal(24,6)"
_PREDECESSOR_COLUMNS = ["prior_node", "prior_enters"]


def tree_intervals(edges: DataFrame) -> DataFrame:
    """Return ``(node, root, depth, first, last)`` for edges ``(src, dst)`` with unique ``dst``.

    A null ``src`` marks a root. Roots and siblings are visited in ascending order, and positions
    start at 1. A node is in another's subtree if and only if its ``first`` is between the other's
    ``first`` and ``last``. Nodes unreachable from a root are excluded.
    """
    local_intervals = snapshot(
        _rank_euler_tour(_build_euler_tour(edges))
        .groupBy("node", "root")
        .agg(
            # Every previously entered node has been exited, except for this node's ancestors.
            expr("int(min_by(2 * entered - steps - 1, steps)) AS depth"),
            F.min("entered").alias("first"),
            F.max("entered").alias("last"),
        )
    )
    tree_sizes = local_intervals.filter("depth = 0").select("root", "last")
    tree_ends = with_running_totals(tree_sizes, ["root"], {"end": col("last")})
    offsets = snapshot(tree_ends.selectExpr("root", "`end` - last AS earlier"))
    return lookup(local_intervals, offsets, "root").selectExpr(
        "node", "root", "depth", "earlier + first AS first", "earlier + last AS last"
    )


def interval_totals(intervals: DataFrame, values: DataFrame) -> DataFrame:
    """Return each ``node`` with its subtree size (``nodes``) and subtree value sums.

    ``values`` may have any number of rows per ``node``. Its other columns are summed, with nulls as
    0 and floats rounded to six decimal places. A subtree sum is the difference of two prefix sums.
    """
    sum_types = {
        n: _FLOAT_DECIMAL_TYPE if dtype in ("float", "double") else dtype
        for n, dtype in values.dtypes
    }
    value_columns = values.drop("node").columns
    aliases = {f"_own{i}": name for i, name in enumerate(value_columns)}
    node_totals = values.groupBy("node").agg(
        *(
            F.sum(col(name).cast(sum_types[name])).alias(alias)
            for alias, name in aliases.items()
        )
    )
    joined = intervals.select("node", "first", "last").join(node_totals, "node", "left")
    prefix_sums = snapshot(
        with_running_totals(
            joined, ["first"], {f"{c}_sum": or_zero(c) for c in aliases}
        )
    )
    end_sums = prefix_sums.selectExpr(
        "first AS last", *(f"{c}_sum AS {c}_end" for c in aliases)
    )
    sums = (
        expr(f"{c}_end - {c}_sum + coalesce({c}, 0)").alias(name)
        for c, name in aliases.items()
    )
    subtree_size = expr("last - first + 1 AS nodes")
    return lookup(prefix_sums, end_sums, "last").select("node", subtree_size, *sums)


def _build_euler_tour(edges: DataFrame) -> DataFrame:
    """Build the entry and exit steps of each node, each linked to its predecessor in the tour."""
    children = edges.filter("src IS NOT NULL").selectExpr(
        "src", "dst", "struct(src, dst) AS edge"
    )
    numbered = with_row_number(children, ["src", "dst"], "place")
    with_prev_sibling = with_previous(numbered, "place", "edge", "previous").selectExpr(
        "src", "dst", "if(previous.src = src, previous.dst, NULL) AS elder"
    )
    roots = edges.filter("src IS NULL").selectExpr("src", "dst", "NULL AS elder")
    entries = with_prev_sibling.unionByName(roots).selectExpr(
        "dst AS node",
        "true AS enters",
        "coalesce(elder, src) AS prior_node",
        "elder IS NULL AS prior_enters",
        "if(src IS NULL, dst, NULL) AS root",
    )
    last_children = children.groupBy("src").agg(F.max("dst")).toDF("dst", "youngest")
    exits = edges.join(last_children, "dst", "left").selectExpr(
        "dst", "false", "coalesce(youngest, dst)", "youngest IS NULL", "NULL"
    )
    return entries.union(exits).selectExpr(
        "*", "bigint(enters) AS entered", "1L AS steps"
    )


def _rank_euler_tour(tour: DataFrame) -> DataFrame:
    """Return each step with its ``root`` and cumulative counts of ``steps`` and nodes ``entered``.

    Each step has at most one successor, so the joins cannot be skewed. Steps on a cycle never
    resolve to a root, so iteration stops once every rooted tour is fully ranked.
    """
    snapshots, stride = IterationSnapshots(), 1
    tour = snapshots.keep(tour)
    while not tour.filter(f"root IS NOT NULL AND steps = {stride}").isEmpty():
        predecessors = tour.select("node", "enters", struct("*")).toDF(
            *_PREDECESSOR_COLUMNS, "prior"
        )
        advanced = (
            tour.filter("root IS NULL")
            .join(predecessors, _PREDECESSOR_COLUMNS)
            .selectExpr(
                "node",
                "enters",
                "prior.prior_node",
                "prior.prior_enters",
                "prior.root",
                "entered + prior.entered AS entered",
                "steps + prior.steps AS steps",
            )
        )
        tour = snapshots.keep(advanced.unionByName(tour.filter("root IS NOT NULL")))
        stride = 2 * stride
    return tour.filter("root IS NOT NULL")
