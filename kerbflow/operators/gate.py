"""Sequential admission of requests against a per-group capacity.

A rejected request consumes no capacity, so this is not a running sum: with a capacity of 100, the
amounts 80, 30, 15 are accepted, rejected, accepted.

It does equal a running sum up to the first rejection. A window function handles those rows, which
covers every group that fits entirely. Only the remaining rows go through a sequential fold.

A regular group is processed by one task. A hot group is split into ordered blocks that run in
parallel once the amount accepted before each is known, which takes a few iterations. A request is
"light" if it needs at most half of the remaining capacity, and "heavy" otherwise. While all light
requests fit and no heavy one does, a block accepts just the sum of its light requests. The first
block where that fails is "contested": it is evaluated row by row and leaves less than half of the
remaining capacity. The iteration count is therefore bounded by the bit length of the capacity,
regardless of row count. Two or three iterations are typical.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from kerbflow.functions.measures import from_hundredths, or_zero, to_hundredths
from kerbflow.operators import folds
from kerbflow.operators.frames import union_all
from kerbflow.operators.ordering import BLOCK_COLUMN, ordered_blocks
from kerbflow.operators.skew import (
    get_hot_key_threshold,
    find_hot_keys,
    get_shuffle_partitions,
    split_by_hot_keys,
)
from kerbflow.sources.scratch import snapshot

_BLOCKS_AT_THRESHOLD = 4
_HOT_BLOCK_OFFSET = 2**30


def admit_in_order(
    requests: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount: Column,
    room: Column,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``accepted_before``: the total amount of the group's earlier accepted requests.

    A request is accepted if ``accepted_before + amount <= room``. The capacity ``room`` is constant
    within a group, and null means no limit. ``order`` must be unique. Requests with a null key or
    without a positive amount are ineligible and get 0. If ``requests`` is expensive to compute,
    pass its source as ``like`` to detect hot keys there instead.
    """
    keys, order = list(keys), list(order)
    is_eligible = expr(
        " AND ".join(["_amount > 0", *(f"`{key}` IS NOT NULL" for key in keys)])
    )
    # Ineligible requests get a zero amount and are salted across separate, negative block IDs.
    salted_block = -1 - pmod(xxhash64(*order), _HOT_BLOCK_OFFSET)
    prepared = requests.withColumn(
        "_amount", or_zero(to_hundredths(amount))
    ).withColumns(
        {
            "_amount": when(is_eligible, col("_amount")).otherwise(0),
            "_room": coalesce(to_hundredths(room), lit(folds.UNLIMITED)),
            "_carried": lit(0).cast("bigint"),
            BLOCK_COLUMN: when(is_eligible, 0).otherwise(salted_block),
        }
    )
    if hot_keys := find_hot_keys(
        requests if like is None else like, keys, with_nulls=False
    ):
        prepared = _partition_hot_groups(snapshot(prepared), keys, order, hot_keys)
    accepted_before = from_hundredths(col("_used")).alias("accepted_before")
    return _with_used_capacity(prepared, keys, order).select(
        *requests.columns, accepted_before
    )


def _with_used_capacity(
    blocks: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Add ``_used``: the amount carried into the block plus that accepted in it before the row."""
    block_keys = [*keys, BLOCK_COLUMN]
    window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    requested_before = col("_carried") + F.sum("_amount").over(window) - col("_amount")
    summed = blocks.withColumn("_filled", requested_before)
    all_fit = expr("_amount = 0 OR _filled + _amount <= _room")
    folded = folds.fold_groups(
        summed.filter(~all_fit), block_keys, order, folds.admit, "_used bigint"
    )
    return (
        summed.filter(all_fit).withColumn("_used", col("_filled")).unionByName(folded)
    )


def _partition_hot_groups(
    requests: DataFrame, keys: list[str], order: list[str], hot_keys: dict[int, int]
) -> DataFrame:
    """Split hot groups into blocks, with the amount accepted in earlier blocks as ``_carried``."""
    spark = requests.sparkSession
    hot_df, regular_df = split_by_hot_keys(
        requests.filter(col(BLOCK_COLUMN) == 0), keys, hot_keys
    )
    num_tasks = min(
        sum(hot_keys.values()) / get_hot_key_threshold(spark),
        get_shuffle_partitions(spark),
    )
    num_blocks = math.ceil(num_tasks * _BLOCKS_AT_THRESHOLD)
    blocks = ordered_blocks(hot_df.drop("_carried"), keys + order, num_blocks)
    # The partition count bounds the number of hot groups and blocks, so broadcasts stay small.
    carried = _accepted_per_block(blocks, keys, order).select(
        *keys,
        BLOCK_COLUMN,
        or_zero(F.sum("_taken").over(_preceding_blocks_window(keys))).alias("_carried"),
    )
    blocks_with_carry = blocks.join(broadcast(carried), [*keys, BLOCK_COLUMN])
    return union_all(
        [regular_df, blocks_with_carry, requests.filter(col(BLOCK_COLUMN) < 0)]
    )


def _preceding_blocks_window(keys: list[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _accepted_per_block(
    blocks: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Return one row per group and block, with its accepted amount as ``_taken``."""
    blocks = blocks.select(*keys, *order, BLOCK_COLUMN, "_amount", "_room")
    block_keys = [*keys, BLOCK_COLUMN]
    accepted = [blocks.select(*block_keys, lit(0).alias("_taken")).distinct()]
    pending = blocks.withColumn("_carried", lit(0).cast("bigint"))
    while True:
        totals = snapshot(_up_to_first_contested(pending, keys, order))
        accepted.append(
            totals.filter("NOT _contested").selectExpr(*block_keys, "_light AS _taken")
        )
        contested = totals.filter("_contested").select(*block_keys, "_carried")
        if contested.isEmpty():
            return (
                union_all(accepted)
                .groupBy(*block_keys)
                .agg(F.sum("_taken").alias("_taken"))
            )
        resolved = snapshot(
            _with_used_capacity(
                blocks.join(broadcast(contested), block_keys), keys, order
            )
            .groupBy(*block_keys, "_carried")
            .agg(expr("sum(if(_used + _amount <= _room, _amount, 0)) AS _taken"))
        )
        accepted.append(resolved.drop("_carried"))
        progress = resolved.selectExpr(
            *keys, f"{BLOCK_COLUMN} AS _done", "_carried + _taken AS _carried"
        )
        pending = blocks.join(broadcast(progress), keys).filter(
            col(BLOCK_COLUMN) > col("_done")
        )


def _up_to_first_contested(
    pending: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Aggregate each group's blocks, up to and including the first contested block."""
    light_amount = when(expr("2 * _amount <= _room - _carried"), col("_amount"))
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
    light_cumsum = or_zero(
        F.sum(light_amount).over(block_window.rowsBetween(Window.unboundedPreceding, 0))
    )
    preceding_blocks = _preceding_blocks_window(keys)
    return (
        pending.filter("_amount <= _room - _carried")
        .withColumn(
            "_heavy_needs", when(light_amount.isNull(), light_cumsum + col("_amount"))
        )
        .groupBy(*keys, BLOCK_COLUMN, "_room", "_carried")
        .agg(
            or_zero(F.sum(light_amount)).alias("_light"),
            F.min("_heavy_needs").alias("_heavy_needs"),
        )
        .withColumn(
            "_carried",
            col("_carried") + or_zero(F.sum("_light").over(preceding_blocks)),
        )
        .withColumn(
            "_contested",
            expr(
                "_carried + _light > _room OR (_carried + _heavy_needs <= _room) IS TRUE"
            ),
        )
        .withColumn("_contested_before", count_if("_contested").over(preceding_blocks))
        .filter("_contested_before = 0")
    )
