"""Traversal of directed graphs given as edges ``(src, dst)``, supporting any depth and cycles.

Unbounded traversals double their stride on each iteration, so a graph a thousand levels deep takes
ten joins. Each iteration is snapshotted to shared storage, which truncates the query plan and lets
a job survive executor loss. In rooted traversals, an edge with a null ``src`` marks a root.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbflow.errors import ConfigurationError
from kerbflow.operators.frames import union_all
from kerbflow.operators.joins import lookup, with_match_flag
from kerbflow.operators.sizes import fits_broadcast
from kerbflow.operators.walks import (
    STRIDE_GROWTH,
    distinct_edges,
    join_ends,
    join_size,
    meet,
    shortest,
)
from kerbflow.sources.scratch import AppendOnlySnapshot, snapshot

Step = Callable[[DataFrame], DataFrame]

_PATH_COUNT_TYPE = "decimal(38,0)"


def tree_paths(edges: DataFrame) -> DataFrame:
    """Return the root-to-node path as ``(node, path)``, given at most one parent per node.

    Uses pointer jumping: ``src`` holds each node's highest known ancestor, and each iteration
    prepends that ancestor's path. Nodes unreachable from a root are excluded.
    """
    walks = edges.selectExpr("src", "dst", "array(dst) AS path")
    max_length = 1
    while not walks.filter(f"src IS NULL AND size(path) = {max_length}").isEmpty():
        ancestors = walks.selectExpr("dst AS src", "src AS top", "path AS upper_path")
        extended = lookup(walks.filter("src IS NOT NULL"), ancestors, "src").selectExpr(
            "top AS src", "dst", "concat(upper_path, path) AS path"
        )
        walks = snapshot(extended.unionByName(walks.filter("src IS NULL")))
        max_length *= 2
    return walks.filter("src IS NULL").selectExpr("dst AS node", "path")


def rooted_paths(edges: DataFrame) -> DataFrame:
    """Return every simple path from a root as ``(node, root, depth, path, copies)``.

    ``copies`` is the path's multiplicity, which exceeds 1 when it includes duplicate edges.
    """
    links = _count_distinct_edges(edges).withColumn("trail", array("dst"))
    return _walk_from_roots(links, _join_disjoint_walks).selectExpr(
        "dst AS node", "trail[0] AS root", "steps AS depth", "trail AS path", "copies"
    )


def reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from a root, including the roots."""
    links = _count_distinct_edges(edges).drop("copies")
    return _walk_from_roots(links, join_ends, shortest).selectExpr("dst AS node")


def rooted_path_counts(edges: DataFrame) -> DataFrame:
    """Count the simple ``paths`` that start at a root, grouped by number of ``steps``.

    Paths are counted without being enumerated. A path can only revisit a node while it stays in
    that node's strongly connected component (SCC). All paths with the same endpoint and the same
    visited nodes in that endpoint's SCC are therefore aggregated into one row.
    """
    links = snapshot(_count_distinct_edges(edges))
    components = cycle_edges(links).select("src", "group").distinct()
    for endpoint in ("src", "dst"):
        labeled = when(
            col(endpoint).isNotNull(), struct(col(endpoint).alias("node"), "group")
        )
        links = lookup(links, components.toDF(endpoint, "group"), endpoint, "left")
        links = links.withColumn(endpoint, labeled).drop("group")
    revisitable_sql = (
        "filter(trail, met -> met.group = src.group OR met.group = dst.group)"
    )

    def sum_path_counts(walks: DataFrame) -> DataFrame:
        trail = sort_array(expr(revisitable_sql)).alias("trail")
        grouped = walks.groupBy("src", "dst", "steps", trail)
        return grouped.agg(F.sum("copies").cast(_PATH_COUNT_TYPE).alias("copies"))

    initial_walks = sum_path_counts(links.withColumn("trail", array("dst")))
    walks = _walk_from_roots(initial_walks, _join_disjoint_walks, sum_path_counts)
    return walks.groupBy("steps").agg(F.sum("copies").alias("paths"))


def path_counts(edges: DataFrame) -> DataFrame:
    """Like :func:`rooted_path_counts`, but count paths of at least one edge from any node."""
    links = edges.select("src", "dst").dropna()
    starts = links.selectExpr("NULL AS src", "src AS dst").distinct()
    return rooted_path_counts(links.unionByName(starts)).filter("steps > 0")


def descendant_totals(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Roll up a ``nodes`` count and sums over each root-reachable ``node`` and its descendants.

    ``values`` has at most one row per ``node``, and its other columns are summed. A descendant
    counts once, however many paths lead to it. The graph is split into trees, each rooted at a
    graph root or a multi-parent node and entered only there. Only these tree roots are paired with
    their ancestors, and each contributes the totals of its whole tree.
    """
    reachable = reachable_nodes(edges).toDF("src")
    links = with_match_flag(
        _count_distinct_edges(edges).select("src", "dst"), reachable, "src", "reached"
    )
    links = snapshot(links.filter("src IS NULL OR reached").drop("reached"))
    forest = snapshot(
        links.groupBy("dst").agg(expr("if(count(*) = 1, max(src), NULL) AS src"))
    )
    paths = tree_paths(forest)
    sums = [F.sum(name).alias(name) for name in ("nodes", *values.drop("node").columns)]
    subtree_totals = snapshot(
        paths.join(values, "node", "left")
        .withColumns({"nodes": lit(1), "top": col("path")[0]})
        .withColumn("node", explode("path"))
        .groupBy("node", "top")
        .agg(*sums)
    )
    cross_edges = lookup(
        links.dropna(), forest.filter("src IS NULL").drop("src"), "dst", "left_semi"
    )
    cross_paths = lookup(cross_edges, paths.toDF("src", "path"), "src", like=links)
    exit_edges = snapshot(
        cross_paths.selectExpr("explode(path) AS src", "dst", "1 AS steps").distinct()
    )
    entry_nodes = exit_edges.selectExpr("dst AS src").distinct()
    root_closure = transitive_closure(
        lookup(exit_edges, entry_nodes, "src", "left_semi")
    )
    reachable_roots = exit_edges.unionByName(join_ends(meet(exit_edges, root_closure)))
    reachable_roots = snapshot(
        reachable_roots.selectExpr("src AS node", "dst AS top").distinct()
    )
    tree_totals = lookup(
        reachable_roots, subtree_totals.filter("node = top").drop("node"), "top"
    )
    # Avoid double counting: if a node cycles back to its tree root, that total covers its subtree.
    own_totals = subtree_totals.join(reachable_roots, ["node", "top"], "left_anti")
    return tree_totals.unionByName(own_totals).groupBy("node").agg(*sums)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every reachable pair ``(src, dst)`` with its shortest distance in ``steps``.

    A node is paired with itself only if it lies on a cycle. When doubling the stride would produce
    too many duplicate pairs, as in a large cycle, the iteration advances by a single edge. Each
    iteration writes only its new pairs.
    """
    closure = AppendOnlySnapshot()
    pairs = closure.add(distinct_edges(edges))
    max_distance = 1
    # Any longer shortest path begins with a shortest path of exactly `max_distance` steps.
    while True:
        frontier = pairs.filter(col("steps") == max_distance)
        join_stats = join_size(frontier, pairs)
        if not join_stats.matches:
            return pairs
        if join_stats.matches <= STRIDE_GROWTH * join_stats.onward:
            joined = meet(frontier, pairs, join_stats)
            max_distance = 2 * max_distance
        else:
            joined = meet(frontier, pairs.filter("steps = 1"))
            max_distance = max_distance + 1
        new_pairs = shortest(join_ends(joined)).join(pairs, ["src", "dst"], "left_anti")
        pairs = closure.add(new_pairs)


def cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges on a cycle, with their strongly connected component as ``group``.

    Each node is labeled with its minimum ancestor and descendant labels. An edge whose endpoints
    differ in either label is not on a cycle. Where both labels are the same node, its component is
    resolved. The remaining edges are relabeled. No DataFrame holds more than a few rows per edge.
    """
    links = snapshot(distinct_edges(edges))
    results = []
    while not results or not links.isEmpty():
        links = _prune_dangling_edges(links)
        labels = _propagate_min_labels(links)
        for endpoint in ("src", "dst"):
            links = lookup(links, labels.toDF(endpoint, f"{endpoint}_labels"), endpoint)
        candidates = snapshot(links.filter("src_labels = dst_labels"))
        is_resolved = expr("src_labels.above = src_labels.below")
        results.append(
            candidates.filter(is_resolved).selectExpr(
                "src", "dst", "src_labels.above AS group"
            )
        )
        links = candidates.filter(~is_resolved).select("src", "dst", "steps")
    return union_all(results)


def cycle_members(edges: DataFrame) -> DataFrame:
    """Return ``(node, lowest, size, steps)``: each cyclic node's component and shortest cycle.

    Cycle lengths are known directly for self-loops, bidirectional edges and simple rings. Only the
    remaining components need a transitive closure, which is computed within each component.
    """
    scc_edges = cycle_edges(edges)
    reversed_edges = scc_edges.selectExpr(
        "dst AS src", "src AS dst", "if(src = dst, 1, 2) AS at_once"
    )
    nodes = snapshot(
        scc_edges.join(reversed_edges, ["src", "dst"], "left")
        .groupBy("src", "group")
        .agg(F.min("at_once").alias("at_once"), count("*").alias("exits"))
    )
    components = nodes.groupBy("group").agg(
        F.min("src").alias("lowest"),
        count("*").alias("size"),
        expr("max(exits) > 1 AND count(at_once) < count(*) AS tangled"),
    )
    unresolved_edges = lookup(
        scc_edges, components.filter("tangled"), "group", "left_semi"
    )
    shortest_cycles = transitive_closure(unresolved_edges).filter("src = dst")
    members = lookup(nodes, components, "group").join(shortest_cycles, "src", "left")
    steps = coalesce("at_once", "steps", col("size").cast("int"))
    return members.select(
        col("src").alias("node"), "lowest", "size", steps.alias("steps")
    )


def _prune_dangling_edges(links: DataFrame) -> DataFrame:
    """Keep only edges between nodes that have arbitrarily long incoming and outgoing walks."""
    strides, max_matches = links, None
    while True:
        strides = snapshot(
            _filter_by_endpoints(strides, strides.select("dst"), strides.select("src"))
        )
        join_stats = join_size(strides, strides)
        if not join_stats.dead_ends:
            return snapshot(
                _filter_by_endpoints(
                    links, strides.select("src"), strides.select("src")
                )
            )
        max_matches = max_matches or STRIDE_GROWTH * join_stats.onward
        if join_stats.matches <= max_matches:
            strides = snapshot(shortest(join_ends(meet(strides, strides, join_stats))))


def _filter_by_endpoints(
    links: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    outgoing = lookup(links, sources.toDF("src").distinct(), "src", "left_semi")
    return lookup(
        outgoing, targets.toDF("dst").distinct(), "dst", "left_semi", like=links
    )


def _propagate_min_labels(links: DataFrame) -> DataFrame:
    """Label each node with its minimum ancestor (``above``) and descendant (``below``).

    Nodes are ordered by hash, and both minimums include the node itself. Pointer jumping speeds up
    propagation along long paths: each node also inherits from the node its current label refers to.
    """
    arcs = links.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (down, src, node)"
    )
    label = struct(xxhash64("node").alias("rank"), "node").alias("label")
    nodes = arcs.select("node").distinct()
    labels = nodes.select(explode(lit([True, False])).alias("down"), "node", label)
    changed = links
    while not changed.isEmpty():
        shortcuts = labels.selectExpr("down", "label.node AS src", "node")
        src_labels = labels.selectExpr("down", "node AS src", "label")
        candidate_labels = lookup(
            arcs.union(shortcuts), src_labels, ["down", "src"]
        ).drop("src")
        labels = snapshot(
            labels.selectExpr("down", "node", "label", "label AS before")
            .unionByName(candidate_labels, allowMissingColumns=True)
            .groupBy("down", "node")
            .agg(
                F.min("label").alias("label"),
                expr("min(label) < min(before) AS changed"),
            )
        )
        changed = labels.filter("changed")
    fields_sql = "max(if(down, label.node, NULL)) AS above, max(if(down, NULL, label.node)) AS below"
    return labels.groupBy("node").agg(expr(f"struct({fields_sql})"))


def nodes_within(edges: DataFrame, starts: DataFrame, max_steps: int) -> DataFrame:
    """Return the distinct pairs ``(src, dst)`` connected by 1 to ``max_steps`` edges.

    Traversal starts only from the nodes in the ``src`` column of ``starts``.
    """
    links = snapshot(distinct_edges(edges))
    initial_walks = lookup(links, starts.select("src").distinct(), "src", "left_semi")
    reachable = _walk_levels(
        initial_walks, links, lambda met: join_ends(met).distinct(), max_steps
    )
    return reachable.select("src", "dst").distinct()


def walks_within(
    edges: DataFrame, max_steps: int, initialize: Step = lambda df: df
) -> DataFrame:
    """Return every walk of 1 to ``max_steps`` edges as ``(src, dst, steps, tag, path)``.

    Cycles are followed, and duplicate edges produce duplicate walks. An arbitrary ``tag``
    distinguishes duplicates so that a join can distribute them across tasks. ``initialize`` may
    add columns to the single-edge walks, and these are passed through to longer walks.
    """
    tagged = edges.selectExpr(
        "src", "dst", "1 AS steps", "monotonically_increasing_id() AS tag"
    )
    links = snapshot(tagged.dropna())
    initial_walks = initialize(links)
    extra_columns = initial_walks.drop(*links.columns).columns

    def extend_walks(met: DataFrame) -> DataFrame:
        path_sql = "array_append(path, next_dst) AS path"
        return join_ends(
            met, "xxhash64(tag, next_tag) AS tag", path_sql, *extra_columns
        )

    return _walk_levels(
        initial_walks.withColumn("path", array("src", "dst")),
        links,
        extend_walks,
        max_steps,
    )


def _count_distinct_edges(edges: DataFrame) -> DataFrame:
    """Count the ``copies`` of each distinct edge, excluding self-loops. Root edges have 0 steps."""
    return (
        edges.filter("dst IS NOT NULL AND src IS DISTINCT FROM dst")
        .groupBy("src", "dst")
        .agg(count("*").alias("copies"))
        .withColumn("steps", expr("if(src IS NULL, 0, 1)"))
    )


def _join_disjoint_walks(met: DataFrame) -> DataFrame:
    """Concatenate walks whose trails (the nodes they must not revisit) are disjoint."""
    disjoint = met.filter(
        "NOT arrays_overlap(trail, next_trail) AND array_contains(next_trail, src) IS NOT TRUE"
    )
    return join_ends(
        disjoint, "concat(trail, next_trail) AS trail", "copies * next_copies AS copies"
    )


def _walk_levels(
    first: DataFrame, links: DataFrame, extend: Step, max_steps: int
) -> DataFrame:
    """Extend ``first`` one edge at a time, skipping snapshots if ``links`` can be broadcast."""
    if max_steps < 1:
        raise ConfigurationError("a walk has at least one step")
    maybe_snapshot = (lambda level: level) if fits_broadcast(links) else snapshot
    levels = [first]
    while len(levels) < max_steps:
        levels[-1] = maybe_snapshot(levels[-1])
        levels.append(extend(meet(levels[-1], links)))
    return union_all(levels)


def _walk_from_roots(
    links: DataFrame, extend: Step, aggregate: Step = lambda df: df
) -> DataFrame:
    """Extend the walks that start at a root until none can be extended further.

    One DataFrame holds the rooted walks shorter than ``depth_bound`` and, keyed by their own
    ``src``, all walks of exactly ``stride`` steps. If the graph is so dense that doubling would
    produce too many rows, the stride stays fixed, so the cost scales with the reachable subgraph.
    """
    walks = snapshot(links)
    depth_bound = stride = 1
    doubling, max_matches = True, None
    while not walks.filter(f"src IS NULL AND steps = {depth_bound - 1}").isEmpty():
        rooted = walks.filter("src IS NULL")
        strides = walks.filter("src IS NOT NULL")
        if doubling:
            join_stats = join_size(walks, strides)
            max_matches = max_matches or STRIDE_GROWTH * join_stats.onward
            doubling = join_stats.matches <= max_matches
        if doubling:
            extended = extend(meet(walks, strides, join_stats)).unionByName(rooted)
            depth_bound = stride = 2 * stride
        else:
            frontier = rooted.filter(col("steps") >= depth_bound - stride)
            extended = extend(meet(frontier, strides)).unionByName(walks)
            depth_bound += stride
        walks = snapshot(aggregate(extended))
    return walks.filter("src IS NULL")
