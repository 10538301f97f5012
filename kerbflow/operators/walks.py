"""Joins that concatenate walks ``(src, dst, steps)``, the step all graph operators iterate."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from kerbflow.functions.measures import or_zero
from kerbflow.operators.frames import count_rows_per_key
from kerbflow.operators.joins import expand
from kerbflow.operators.skew import get_hot_key_threshold

# The stride is not doubled if that would grow the row count by more than this factor.
STRIDE_GROWTH = 8


def distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").dropna().distinct().withColumn("steps", lit(1))


class JoinSize(NamedTuple):
    onward: int
    matches: float
    heaviest_node: float
    dead_ends: int


def join_size(walks: DataFrame, onward: DataFrame) -> JoinSize:
    """Compute cardinality statistics for :func:`meet` without running the join."""
    endpoints = {
        "entering": walks.selectExpr("dst AS node"),
        "leaving": onward.selectExpr("src AS node"),
    }
    in_degree = col("entering").cast("double")
    out_degree = col("leaving")
    matches = in_degree * out_degree
    max_node_rows = F.max(matches + in_degree + out_degree)
    aggregates = (
        F.sum(out_degree),
        F.sum(matches),
        max_node_rows,
        count_if(matches == 0),
    )
    return JoinSize(
        *count_rows_per_key(endpoints, "node").agg(*map(or_zero, aggregates)).first()
    )


def meet(
    walks: DataFrame, onward: DataFrame, size: JoinSize | None = None
) -> DataFrame:
    """Join each walk to every ``onward`` walk that starts at its destination.

    Columns from ``onward`` are prefixed with ``next_``. Skew handling is skipped when ``size``
    shows low fan-out and no hot keys.
    """
    alias_exprs = (f"{name} AS next_{name}" for name in onward.columns if name != "src")
    onward = onward.selectExpr("src AS dst", *alias_exprs)
    has_low_fanout = size is not None and size.matches <= STRIDE_GROWTH * size.onward
    if has_low_fanout and size.heaviest_node <= get_hot_key_threshold(
        walks.sparkSession
    ):
        return walks.join(onward, "dst")
    return expand(walks, onward, "dst")


def join_ends(met: DataFrame, *more: str) -> DataFrame:
    return met.selectExpr(
        "src", "next_dst AS dst", "steps + next_steps AS steps", *more
    )


def shortest(walks: DataFrame) -> DataFrame:
    return walks.groupBy("src", "dst").agg(F.min("steps").alias("steps"))
