"""Connected components via alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from kerbflow.operators.frames import count_rows_per_key
from kerbflow.operators.joins import lookup
from kerbflow.sources.scratch import snapshot


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    ``links`` is an edge list with two columns of numeric node ids. The number of iterations is
    logarithmic in the component size, no iteration increases the edge count, and a node's
    neighbours are never collected in one place.
    """
    edges = snapshot(_canonicalize_edges(links))
    while not _are_stars(edges):
        edges = snapshot(_small_star(snapshot(_large_star(edges))))
    return edges.toDF("node", "root")


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    node_cols = links.columns
    edges = links.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    return edges.filter(col("high") != col("low")).distinct()


def _get_min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(name, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup(edges, _get_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup(edges, _get_min_neighbours(edges, "high"), "high")
    endpoint = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(joined.select(endpoint.alias("moved"), "lowest"))


def _are_stars(edges: DataFrame) -> bool:
    endpoints = {
        side: edges.select(col(side).alias("node")) for side in ("high", "low")
    }
    return (
        count_rows_per_key(endpoints, "node")
        .filter("high > 0 AND high + low > 1")
        .isEmpty()
    )
