"""Incremental maintenance of a transitive closure with distances as edges are added and deleted.

Uses delete and rederive (DRed; Gupta, Mumick and Subrahmanian, 1993). A pair is affected if one
of its shortest paths uses a deleted edge, which can be checked from its distance without traversal.
Affected pairs are removed, then rederived from the unaffected pairs and the added edges.
This prevents a stale pair in a cycle from being rederived from itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from kerbflow.operators.frames import (
    tagged_union,
    union_all,
    union_allow_missing_columns,
)
from kerbflow.operators.joins import expand, lookup
from kerbflow.operators.walks import (
    STRIDE_GROWTH,
    distinct_edges,
    join_ends,
    join_size,
    meet,
    shortest,
)
from kerbflow.sources.scratch import IterationSnapshots, snapshot

_ENDPOINT_COLUMNS = ["src", "dst"]


def closure_changes(
    closure: DataFrame, added: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Return ``(src, dst, before, after)`` for each changed distance, with null for no path.

    ``closure`` has columns ``(src, dst, steps)``; its one-step pairs are the edges. Deletes are
    applied before additions, and no-op changes are allowed. Only pairs that start at a changed
    edge's source, its ancestors, or their direct successors are processed.
    """
    requested = snapshot(
        tagged_union(
            {"add": distinct_edges(added), "delete": distinct_edges(deleted)}, "request"
        )
        .groupBy(*_ENDPOINT_COLUMNS, "steps")
        .agg(bool_or(col("request") == "add").alias("is_added"))
    )
    existing = lookup(closure, requested, _ENDPOINT_COLUMNS, "left_semi").withColumn(
        "is_there", lit(True)
    )
    compared = requested.join(existing, [*_ENDPOINT_COLUMNS, "steps"], "left")
    changed = snapshot(
        compared.filter("is_added = (is_there IS NULL)").drop("is_there")
    )
    added = changed.filter("is_added").drop("is_added")
    deleted = changed.filter("NOT is_added").drop("is_added")
    ancestors = lookup(
        closure, changed.selectExpr("src AS dst").distinct(), "dst", "left_semi"
    )
    sources = snapshot(ancestors.select("src").union(changed.select("src")).distinct())
    source_pairs = snapshot(lookup(closure, sources, "src", "left_semi"))
    first_hops = source_pairs.filter("steps = 1").unionByName(added)
    successors = first_hops.selectExpr("dst AS src").subtract(sources)
    known_pairs = source_pairs.unionByName(
        snapshot(lookup(closure, successors, "src", "left_semi"))
    )

    affected = snapshot(_find_affected_pairs(source_pairs, known_pairs, deleted))
    unaffected = known_pairs.join(affected, _ENDPOINT_COLUMNS, "left_anti")
    first_hops = first_hops.join(deleted, _ENDPOINT_COLUMNS, "left_anti")
    seeds = [
        added,
        join_ends(meet(added, unaffected)),
        _find_alternative_paths(affected, first_hops, unaffected),
    ]
    derived = _relax_distances(
        union_all(seeds),
        source_pairs.join(affected, _ENDPOINT_COLUMNS, "left_anti"),
        first_hops,
    )
    return (
        derived.withColumnRenamed("steps", "after")
        .join(affected, _ENDPOINT_COLUMNS, "full")
        .join(
            source_pairs.withColumnRenamed("steps", "before"), _ENDPOINT_COLUMNS, "left"
        )
        .filter("before IS DISTINCT FROM after")
        .select(*_ENDPOINT_COLUMNS, "before", "after")
    )


def _find_affected_pairs(
    source_pairs: DataFrame, known_pairs: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Return the pairs that have a shortest path through a deleted edge."""

    def filter_shortest(paths: DataFrame) -> DataFrame:
        return source_pairs.join(
            paths.distinct(), [*_ENDPOINT_COLUMNS, "steps"], "left_semi"
        )

    prefixes = snapshot(
        filter_shortest(join_ends(meet(source_pairs, deleted)).unionByName(deleted))
    )
    return filter_shortest(
        join_ends(meet(prefixes, known_pairs)).unionByName(prefixes)
    ).select(_ENDPOINT_COLUMNS)


def _find_alternative_paths(
    affected: DataFrame, first_hops: DataFrame, unaffected: DataFrame
) -> DataFrame:
    """Return paths that reconnect an affected pair via one edge followed by an unaffected pair."""
    candidates = expand(affected, first_hops.selectExpr("src", "dst AS via"), "src")
    suffixes = unaffected.selectExpr("src AS via", "dst", "steps + 1 AS steps")
    return lookup(candidates, suffixes, ["via", "dst"]).drop("via")


def _relax_distances(
    candidates: DataFrame, unaffected: DataFrame, first_hops: DataFrame
) -> DataFrame:
    """Extend candidate paths backwards and return the pairs with a new or shorter distance.

    Pairs improved in one iteration are extended by entire known paths in the next, or by single
    edges if that would produce too many duplicate pairs.
    """
    snapshots = IterationSnapshots()
    derived = candidates.limit(0)
    while True:
        shorter = (
            shortest(candidates)
            .join(
                unaffected.withColumnRenamed("steps", "stands"),
                _ENDPOINT_COLUMNS,
                "left",
            )
            .filter("steps < stands OR stands IS NULL")
        )
        best = snapshots.keep(
            union_allow_missing_columns(
                derived.withColumn("had", col("steps")), shorter
            )
            .groupBy(_ENDPOINT_COLUMNS)
            .agg(
                F.min("steps").alias("steps"), expr("min(steps) <=> min(had) AS is_old")
            )
        )
        derived = best.drop("is_old")
        improved = best.filter("NOT is_old").drop("is_old")
        paths = unaffected.unionByName(derived)
        size = join_size(
            improved.selectExpr("src AS dst"), paths.selectExpr("dst AS src")
        )
        if not size.matches:
            return derived
        if size.matches <= STRIDE_GROWTH * size.onward:
            candidates = join_ends(meet(paths, improved, size))
        else:
            candidates = join_ends(meet(first_hops, improved))
