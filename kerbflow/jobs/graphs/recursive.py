"""Catalogue traversal from a set of start nodes using a recursive CTE.

Intended for SQL users and traversals from a few nodes: it runs one join per level and visits only
reachable nodes. To traverse entire catalogues of any depth, use ``hierarchy_paths``.
"""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from kerbflow.errors import ConfigurationError
from kerbflow.operators.joins import lookup
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_tables

DEFAULT_MAX_DEPTH = 100

# Paths stop before revisiting a node. LIMIT ALL disables Spark's recursion row limit, and
# exceeding the recursion level limit fails the query, so paths are never silently truncated.
# Spark replans each level, so without the MERGE hint it would collect and broadcast either the
# edges or the intermediate paths once per level.
WALK_SQL = """
WITH RECURSIVE walk (start_id, node_id, depth, path) MAX RECURSION LEVEL {levels} AS (
    SELECT node_id, node_id, 0, array(node_id) FROM {starts}
    UNION ALL
    SELECT /*+ MERGE(links) */ start_id, next_id, depth + 1, array_append(path, next_id)
    FROM walk JOIN {links} AS links USING (node_id)
    WHERE NOT array_contains(path, next_id)
)
SELECT * FROM walk LIMIT ALL
"""


def catalogue_walk(
    edges: DataFrame,
    start_nodes: DataFrame,
    *,
    upward: bool = False,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Return all paths from ``start_nodes`` to their descendants, or ancestors if ``upward``.

    ``start_nodes`` must have one column. Returns ``(start_id, node_id, depth, path)``, including
    each start node at depth 0. Edges and start nodes are deduplicated, and nulls are dropped.
    Raises ``ConfigurationError`` if a path is longer than ``max_depth``.
    """
    edge_cols = ("child_id", "parent_id") if upward else ("parent_id", "child_id")
    paths = edges.sparkSession.sql(
        WALK_SQL,
        levels=max_depth + 1,
        starts=start_nodes.toDF("node_id").dropna().distinct(),
        links=snapshot(
            edges.select(*edge_cols).dropna().distinct().toDF("node_id", "next_id")
        ),
    )
    try:
        return snapshot(paths)
    except (PySparkException, Py4JJavaError) as error:
        if "RECURSION_LEVEL_LIMIT_EXCEEDED" not in str(error):
            raise
        raise ConfigurationError(
            f"a path is longer than {max_depth}; raise max_depth"
        ) from None


def waste_type_lineage(
    spark: SparkSession, data_dir: Folders, *, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    """Return every path from each collected waste type to its ancestor categories.

    Each row includes the type's pickup count. A type missing from the catalogues produces a single
    row at depth 0. Paths longer than ``max_depth`` fail the job rather than being truncated.
    """
    edges, pickups = read_tables(
        spark, data_dir, "category_hier", "collection_fragment"
    )
    pickup_counts = snapshot(
        pickups.groupBy("waste_type").count().toDF("start_id", "pickup_count")
    )
    paths = catalogue_walk(
        edges, pickup_counts.select("start_id"), upward=True, max_depth=max_depth
    )
    return lookup(paths, pickup_counts, "start_id").selectExpr(
        "start_id AS waste_type", "node_id", "depth", "path", "pickup_count"
    )
