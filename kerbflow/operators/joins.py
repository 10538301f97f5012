"""Skew-resistant equi-joins.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
nothing downstream needs the partitioning. These joins salt hot keys explicitly, so they work in
any query plan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kerbflow.operators.sizes import fits_broadcast, is_estimated_small, guard_broadcast
from kerbflow.operators.skew import (
    KEY_HASH_COLUMN,
    get_hot_key_threshold,
    find_hot_keys,
    get_shuffle_partitions,
)
from kerbflow.sources.values import values_frame

# Salt buckets are smaller than the hot key threshold so that they distribute evenly across tasks.
_SPLITS_AT_THRESHOLD = 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has one row per key: inner, left, left_semi or left_anti.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, with each hot
    key's rows salted across several tasks and its table row replicated to them. The salt is a hash
    of the row's content, so include an ID column in ``rows``.

    If given, ``like`` is used for hot key detection. Pass the source table when ``rows`` is
    expensive to compute, or historical rows when it is a stream.
    """
    keys = _key_list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    skew_reference = rows if like is None else like
    hot_keys = {} if skew_reference.isStreaming else find_hot_keys(skew_reference, keys)
    grid = {
        key: (_num_splits(rows, row_count), 1) for key, row_count in hot_keys.items()
    }
    return _grid_join(rows, guard_broadcast(table), keys, how, grid)


def with_match_flag(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    flag_col: str,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is in ``table`` (one row per key)."""
    joined = lookup(
        rows, table.select(on, lit(True).alias(flag_col)), on, "left", like=like
    )
    return joined.select(*rows.columns, col(flag_col).isNotNull().alias(flag_col))


def pair_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join.

    A key's cost is its input rows plus its output rows. When that is too much for one task, both
    sides are salted and each task joins one left bucket to one right bucket.
    """
    keys = _key_list(on)
    spark = left.sparkSession
    left, right = left.dropna(subset=keys), right.dropna(subset=keys)
    key_hashes = _with_key_hash(left, left, keys).select(
        KEY_HASH_COLUMN, lit(True).alias("is_left")
    )
    key_hashes = key_hashes.union(
        _with_key_hash(right, left, keys).select(KEY_HASH_COLUMN, lit(False))
    )
    hot_key_stats = (
        key_hashes.groupBy(KEY_HASH_COLUMN)
        .agg(
            count_if("is_left").alias("lefts"),
            count_if(~col("is_left")).alias("rights"),
        )
        .withColumn("work", expr("double(lefts) * rights + lefts + rights"))
        .filter(col("work") > get_hot_key_threshold(spark))
        .orderBy(desc("work"))
        .take(get_shuffle_partitions(spark))
    )
    grid = {
        key: _grid_shape(left_count, right_count, _num_splits(left, cost))
        for key, left_count, right_count, cost in hot_key_stats
    }
    return _grid_join(
        left if grid else _repartition_if_small(left), right, keys, "inner", grid
    )


def expand(rows: DataFrame, table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner join to a ``table`` with any number of rows per key, broadcasting it if it is small."""
    if fits_broadcast(table):
        return _repartition_if_small(rows).join(broadcast(table), _key_list(on))
    return pair_join(rows, guard_broadcast(table), on)


def _repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input so that a single task does not produce all of the join output."""
    if not is_estimated_small(rows):
        return rows
    spark = rows.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return rows.repartition(num_partitions, *rows.columns)


def _key_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _num_splits(rows: DataFrame, cost: float) -> int:
    spark = rows.sparkSession
    num_tasks = min(cost / get_hot_key_threshold(spark), get_shuffle_partitions(spark))
    return math.ceil(num_tasks * _SPLITS_AT_THRESHOLD)


def _grid_shape(left_count: int, right_count: int, num_cells: int) -> tuple[int, int]:
    """Choose salt bucket counts proportional to each side's size to minimize row replication."""
    left_buckets = math.ceil(
        math.sqrt(num_cells * max(left_count, 1) / max(right_count, 1))
    )
    left_buckets = min(left_buckets, num_cells)
    return left_buckets, math.ceil(num_cells / left_buckets)


def _with_key_hash(
    rows: DataFrame, schema_source: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the key hash, casting first because equal keys of different types can hash differently."""
    schema = schema_source.schema.toNullable()
    cast_keys = (col(key).try_cast(schema[key].dataType) for key in keys)
    return rows.withColumn(KEY_HASH_COLUMN, xxhash64(*cast_keys))


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    grid: dict[int, tuple[int, int]],
) -> DataFrame:
    """Perform a salted join, where ``grid`` maps hot key hashes to (left, right) bucket counts."""
    if not grid:
        return left.join(right, keys, how)
    spark = left.sparkSession
    grid_rows = ((key, *shape) for key, shape in grid.items())
    bucket_counts = values_frame(
        spark, grid_rows, f"{KEY_HASH_COLUMN} bigint, _left bigint, _right bigint"
    )

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        # Derive the salt from the row's content so that it is deterministic across task retries.
        hash_inputs = (
            col(n).cast("string") if "map<" in dtype else n for n, dtype in df.dtypes
        )
        salt = pmod(xxhash64(*hash_inputs), coalesce(salt_col, lit(1)))
        other_salts = sequence(lit(0), coalesce(other_salt_col, lit(1)) - 1)
        return (
            _with_key_hash(df, left, keys)
            .join(broadcast(bucket_counts), KEY_HASH_COLUMN, "left")
            .select(
                *df.columns,
                salt.alias(salt_col),
                explode(other_salts).alias(other_salt_col),
            )
        )

    # A fixed partition count stops AQE from coalescing small partitions with high join fan-out.
    salted_keys = [*keys, "_left", "_right"]
    salted_left = add_salts(left, "_left", "_right").repartition(
        get_shuffle_partitions(spark), *salted_keys
    )
    return salted_left.join(add_salts(right, "_right", "_left"), salted_keys, how).drop(
        "_left", "_right"
    )
