"""Helpers for unioning DataFrames and stacking aggregates into rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_allow_missing_columns(*dfs: DataFrame) -> DataFrame:
    """Like :func:`union_all`, but fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Like :func:`union_all`, with a leading ``tag_col`` that names each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def row_counts(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Return one ``(tag_col, row_count)`` row per DataFrame, including empty ones."""
    counts = {name: df.agg(count("*").alias("row_count")) for name, df in dfs.items()}
    return tagged_union(counts, tag_col)


def aggregate_each(
    df: DataFrame, aggs: Mapping[str, list[Column]], tag_col: str
) -> DataFrame:
    """Return one row per named list of aggregates in a single scan, even for empty input."""
    results = (
        struct(lit(name).alias(tag_col), *columns) for name, columns in aggs.items()
    )
    return df.agg(array(*results).alias("results")).select(inline("results"))


def count_rows_per_key(dfs: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per value of ``key``, with a row count column for each DataFrame.

    This compares tables in one shuffle and avoids join fan-out on duplicate keys.
    """
    keys = tagged_union({name: df.select(key) for name, df in dfs.items()}, "_frame")
    return keys.groupBy(key).agg(*(count_if(col("_frame") == n).alias(n) for n in dfs))
