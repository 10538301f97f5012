"""Sharding by best-fit-decreasing bin packing, keeping each group of rows in one shard.

Best-fit decreasing only needs the number of groups of each size. The packing is therefore planned
on a histogram, and Spark joins the plan to the groups on their size rank. The result is identical
to a sequential packing. Sizes that sum to n have fewer than sqrt(2n) distinct values, so the
histogram has about 14 million entries for 100 TB in the worst case.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    unhex,
)

from kerbflow.errors import ConfigurationError
from kerbflow.llm.best_fit import best_fit_decreasing
from kerbflow.llm.columns import unpack_row, pack_row
from kerbflow.operators.joins import lookup
from kerbflow.operators.ordering import with_row_number
from kerbflow.operators.skew import get_shuffle_partitions
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.values import values_frame

_RANKS_PER_TASK = 1 << 16

Histogram = Sequence[tuple[int, int]]
ShardPlan = list[tuple[int, int]]


def assign_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    sort_key: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    size_digits: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard), both numbered consecutively from 0.

    Rows with the same ``group_key`` (a string or binary of any length) are placed contiguously in
    one shard, ordered by ``sort_key``. Null keys form one group. Pass either ``capacity``, in units
    of ``size``, to use as few shards as best fit finds, or ``shards``, to get that many balanced
    shards if there are enough groups. A group that exceeds the capacity gets its own shard.
    Null or negative sizes count as 0, and the minimum group size is 1. Size ties are broken by a
    digest of the key. Duplicate rows each get a slot, and empty input returns an empty DataFrame.

    Group sizes are exact by default. Set ``size_digits`` to shrink the histogram further by
    rounding them up to that many significant bits.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ConfigurationError(
            "give either a positive capacity or a positive number of shards"
        )
    digest = coalesce(unhex(sha2(group_key, 256)), lit(b""))
    members = snapshot(
        pack_row(df, key=digest, size=greatest(size, lit(0)), order=sort_key)
    )
    group_size = greatest(F.sum("size").cast("bigint"), lit(1))
    group_size = _round_up_size(group_size, size_digits) if size_digits else group_size
    groups = snapshot(members.groupBy("key").agg((-group_size).alias("minus_size")))
    histogram = [
        (-negated_size, count)
        for negated_size, count in groups.groupBy("minus_size").count().collect()
    ]
    plan = (
        plan_balanced_shards(histogram, shards)
        if shards
        else best_fit_decreasing(histogram, capacity)
    )
    ranked = with_row_number(groups, ["minus_size", "key"], "rank", after=-1)
    group_shards = ranked.join(_map_ranks_to_shards(df, list(plan)), "rank").select(
        "key", "shard"
    )
    assigned = snapshot(lookup(members, group_shards, "key"))
    numbered = with_row_number(assigned, ["shard", "key", "order"], "serial")
    shard_offsets = snapshot(
        numbered.groupBy("shard").agg(F.min("serial").alias("first"))
    )
    with_slots = lookup(numbered, shard_offsets, "shard").withColumn(
        "slot", expr("serial - first")
    )
    return unpack_row(with_slots, "shard", "slot")


def write_shards(assigned: DataFrame, output_path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_path)


def plan_balanced_shards(histogram: Histogram, shards: int) -> ShardPlan:
    """Plan a best-fit packing into ``shards`` bins of roughly equal size.

    A group larger than the target size gets its own bin, and the rest share the remaining bins.
    """
    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in sorted(histogram, reverse=True):
        if size * remaining_shards <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_shards = remaining_shards - count
    return list(
        best_fit_decreasing(histogram, remaining_size // remaining_shards, shards)
    )


def _round_up_size(size: Column, significant_bits: int) -> Column:
    excess_bits = greatest(length(F.bin(size)) - significant_bits, lit(0))
    return size + pmod(-size, F.pow(2.0, excess_bits).cast("bigint"))


def _map_ranks_to_shards(df: DataFrame, plan: ShardPlan) -> DataFrame:
    spark = df.sparkSession
    rank_offsets = list(accumulate((count for _, count in plan), initial=0))
    rank_ranges = zip(
        (shard_id for shard_id, _ in plan), rank_offsets, rank_offsets[1:]
    )
    last_rank = least(col("first") + _RANKS_PER_TASK, col("stop")) - 1
    return (
        values_frame(spark, rank_ranges, "shard int, start bigint, stop bigint")
        .withColumn(
            "first", expr(f"explode(sequence(start, stop - 1, {_RANKS_PER_TASK}))")
        )
        .repartition(get_shuffle_partitions(spark), "first")
        .select("shard", explode(sequence("first", last_rank)).alias("rank"))
    )
