"""Window calculations over a globally ordered table, without moving it to a single partition."""

from collections.abc import Mapping, Sequence
from decimal import Context, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    when,
)

from kerbflow.operators.joins import lookup
from kerbflow.operators.skew import find_hot_keys, split_by_hot_keys
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.values import values_frame

BLOCK_COLUMN = "_block"
_LAG_BUCKET_ROWS = 4096
_MAX_DECIMAL_PRECISION = 38


def ordered_blocks(
    rows: DataFrame, order: Sequence[str | Column], num_blocks: int | None = None
) -> DataFrame:
    """Range-partition by ``order`` into similarly sized blocks, numbered in ``BLOCK_COLUMN``.

    Spark resamples the range boundaries on each evaluation, so the result is snapshotted.
    """
    partitioned = (
        rows.repartitionByRange(num_blocks, *order)
        if num_blocks
        else rows.repartitionByRange(*order)
    )
    return snapshot(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))


def with_running_totals(
    rows: DataFrame, order: Sequence[str], increments: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total for each named integer or decimal column in ``increments``.

    Each block computes a local running total and adds the sum of the preceding blocks. Only the
    block totals, one row per shuffle partition, are collected to the driver.
    """
    blocks = ordered_blocks(rows.withColumns(dict(increments)), order)
    sums = blocks.groupBy(BLOCK_COLUMN).agg(*(F.sum(n).alias(n) for n in increments))
    totals = sorted(sums.collect())
    with localcontext(Context(prec=_MAX_DECIMAL_PRECISION)):
        offsets = [
            list(accumulate((block[name] for block in totals), initial=0))
            for name in increments
        ]
    offsets_df = values_frame(
        rows.sparkSession,
        zip((block[BLOCK_COLUMN] for block in totals), *offsets),
        ", ".join(
            [
                f"{BLOCK_COLUMN} int",
                *(f"_before_{name} {dtype}" for name, dtype in sums.dtypes[1:]),
            ]
        ),
    )
    running_window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.repartitionById(
            totals[-1][BLOCK_COLUMN] + 1 if totals else 1, BLOCK_COLUMN
        )
        .join(broadcast(offsets_df), BLOCK_COLUMN)
        .withColumns(
            {n: col(f"_before_{n}") + F.sum(n).over(running_window) for n in increments}
        )
        .drop(*offsets_df.columns)
    )


def with_group_prefix_sum(
    rows: DataFrame, keys: Sequence[str], order: str, increment: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of an integer ``increment`` within groups of any size."""
    running_totals = snapshot(
        with_running_totals(rows, [*keys, order], {output_col: increment})
    )
    prefix_sums = running_totals.withColumn(output_col, col(output_col) - increment)
    group_offsets = prefix_sums.groupBy(*keys).agg(
        min_by(output_col, order).alias("_opening")
    )
    joined = lookup(prefix_sums, group_offsets, keys)
    return joined.select(
        *rows.columns, (col(output_col) - col("_opening")).alias(output_col)
    )


def with_count_and_next(
    rows: DataFrame,
    key: str,
    order: str,
    counted: Column,
    shown: Column,
    *,
    like: DataFrame,
) -> DataFrame:
    """Add a per-key running count (``so_far``) of rows matching ``counted``, and a ``next`` value.

    ``next`` is the value of ``shown`` in the following row, or null for the last row. A non-hot key
    uses a single window. Hot keys, detected in the source table ``like``, are split into blocks.
    """

    def add_window_columns(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        running_count = count_if(counted).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {"so_far": running_count, "next": lead(shown).over(window)}
        )

    if not (hot_keys := find_hot_keys(like, [key])):
        return add_window_columns(rows, key)
    hot_rows, regular_rows = split_by_hot_keys(rows, [key], hot_keys)
    blocks = ordered_blocks(hot_rows, [key, order])
    across_blocks = Window.partitionBy(key).orderBy(BLOCK_COLUMN)
    boundaries = (
        blocks.groupBy(key, BLOCK_COLUMN)
        .agg(count_if(counted).alias("_own"), min_by(shown, order).alias("_first"))
        .select(
            key,
            BLOCK_COLUMN,
            (F.sum("_own").over(across_blocks) - col("_own")).alias("_earlier"),
            lead("_first").over(across_blocks).alias("_following"),
        )
    )
    hot_results = lookup(
        add_window_columns(blocks, key, BLOCK_COLUMN),
        snapshot(boundaries),
        [key, BLOCK_COLUMN],
        like=blocks,
    ).select(
        *rows.columns,
        expr("so_far + _earlier AS so_far"),
        coalesce("next", "_following"),
    )
    return add_window_columns(regular_rows, key).union(hot_results)


def with_previous_non_null(
    blocks: DataFrame, keys: Sequence[str], order: str, value: Column, output_col: str
) -> DataFrame:
    """Add the last non-null ``value`` from preceding rows with the same key, or null if none.

    ``blocks`` must come from :func:`ordered_blocks`, and keys must not be null. Each window covers
    one block of one key, and only each block's last value is carried forward, so a key may have any
    number of rows.
    """
    block_keys = [*keys, BLOCK_COLUMN]
    preceding_frame = (Window.unboundedPreceding, -1)
    within_block = (
        Window.partitionBy(*block_keys).orderBy(order).rowsBetween(*preceding_frame)
    )
    across_blocks = (
        Window.partitionBy(*keys).orderBy(BLOCK_COLUMN).rowsBetween(*preceding_frame)
    )
    boundaries = (
        blocks.groupBy(*block_keys)
        .agg(max_by(value, when(value.isNotNull(), col(order))).alias("_closing"))
        .select(
            *block_keys,
            last("_closing", ignorenulls=True).over(across_blocks).alias("_handed_on"),
        )
        .filter("_handed_on IS NOT NULL")
    )
    prev_value = coalesce(
        last(value, ignorenulls=True).over(within_block), "_handed_on"
    )
    return blocks.join(boundaries.hint("merge"), block_keys, "left").select(
        *blocks.columns, prev_value.alias(output_col)
    )


def with_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order``, starting at ``after + 1``."""
    numbered = with_running_totals(rows, order, {output_col: lit(1)})
    return numbered.select((col(output_col) + after).alias(output_col), *rows.columns)


def with_previous(
    rows: DataFrame, position_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's ``value_col``, given consecutive row numbers in ``position_col``.

    Rows are bucketed by position, and the last row of each bucket is replicated into the next.
    """
    bucket = expr(f"{position_col} div {_LAG_BUCKET_ROWS}")
    next_row_bucket = expr(f"({position_col} + 1) div {_LAG_BUCKET_ROWS}")
    return (
        rows.withColumn("_run", explode(sequence(bucket, next_row_bucket)))
        .withColumn(
            output_col,
            lag(value_col).over(Window.partitionBy("_run").orderBy(position_col)),
        )
        .filter(col("_run") == bucket)
        .drop("_run")
    )
