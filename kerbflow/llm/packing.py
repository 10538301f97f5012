"""Sequence packing using hierarchical best-fit decreasing bin packing.

Each partition packs its own pieces, largest first, and finalises its nearly full bins locally.
Each underfull bin moves up one level of a merge tree as a single item, to be packed with those of
other partitions. Each level tolerates more waste than the previous one, so progressively fewer
bins move up. Only pieces in underfull bins are shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    greatest,
    lit,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from kerbflow.errors import ConfigurationError
from kerbflow.llm.batches import coalesce_batches, sizes_to_offsets
from kerbflow.llm.best_fit import best_fit_decreasing
from kerbflow.llm.columns import ROW_COLUMN, unpack_row, pack_row
from kerbflow.operators.joins import lookup
from kerbflow.sources.scratch import snapshot

_PLACEMENT_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("sequence_id", "offset", "fill")]
)
# A bin id encodes its level, its partition and a counter. These are the widths of the last two.
_PARTITION_BITS, _COUNTER_BITS = 26, 31
# Size limits for the batch that a task packs at a time.
_RUN_BYTES, _RUN_ITEMS = 24 << 20, 200_000
_WASTE_GROWTH = 4


def pack(
    pieces: DataFrame,
    capacity: int,
    length_column: str = "length",
    *,
    waste: float = 0.01,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    A bin is nearly full when its unused fraction is at most ``waste``. One task merges the
    underfull bins of ``fan_in`` tasks. Sequence ids are arbitrary. Duplicate rows are each placed,
    a null or negative length counts as zero, and a piece longer than ``capacity`` fills its own
    sequence. Empty input produces empty output.
    """
    if capacity < 1 or waste <= 0 or fan_in < 2:
        raise ConfigurationError(
            "packing needs a capacity, some waste and a fan-in of 2 or more"
        )
    items = pack_row(pieces, size=greatest(col(length_column).cast("bigint"), lit(0)))
    return unpack_row(
        _assign_bins(items, capacity, waste, fan_in, level=0), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one ``(sequence_id, n_tokens, doc_ids, lengths, ids)`` per sequence.

    Null and duplicate ids are preserved, a long document spans several sequences, and other
    columns are dropped. Empty input produces empty output.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.repartition("sequence_id").groupBy("sequence_id")
    return sequences.agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    ).select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _assign_bins(
    items: DataFrame, capacity: int, waste: float, fan_in: int, level: int
) -> DataFrame:
    """Recursively pack ``(ROW_COLUMN, size)`` rows into ``(ROW_COLUMN, sequence_id, offset)``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin_id = (
            level << _PARTITION_BITS | TaskContext.get().partitionId()
        ) << _COUNTER_BITS
        for batch in coalesce_batches(batches, _RUN_BYTES, _RUN_ITEMS):
            bins, offsets, bin_loads = pack_sizes(batch["size"].to_numpy(), capacity)
            placement = [next_bin_id + bins, offsets, bin_loads[bins]]
            yield pa.record_batch(
                [batch[ROW_COLUMN], *placement], [ROW_COLUMN, *_PLACEMENT_SCHEMA.names]
            )
            next_bin_id += len(bin_loads)

    # Bin ids depend on partitioning and row order, so materialise them once.
    assigned = snapshot(
        items.mapInArrow(
            pack_partition, StructType([items.schema[ROW_COLUMN], *_PLACEMENT_SCHEMA])
        )
    )
    # Best fit leaves at most one half-empty bin per batch, so recursion terminates at that limit.
    is_underfull = col("fill") < capacity * (1 - min(waste, 0.5))
    underfull_bins = (
        assigned.filter(is_underfull)
        .select("sequence_id", "fill")
        .distinct()
        .toDF(ROW_COLUMN, "size")
    )
    source_task = shiftright(ROW_COLUMN, _COUNTER_BITS)
    num_bins, num_tasks = underfull_bins.agg(
        count("*"), count_distinct(source_task)
    ).first()
    if num_bins < 2 or (num_tasks == 1 and level > 0):
        return assigned.drop("fill")
    num_partitions = max(
        math.ceil(num_tasks / fan_in), math.ceil(num_bins / _RUN_ITEMS)
    )
    repartitioned = underfull_bins.repartitionById(num_partitions, F.hash(ROW_COLUMN))
    merged = _assign_bins(
        repartitioned, capacity, waste * _WASTE_GROWTH, fan_in, level + 1
    )
    bin_mapping = merged.toDF("sequence_id", "home", "shift")
    reassigned = lookup(assigned.filter(is_underfull), bin_mapping, "sequence_id")
    reassigned = reassigned.select(ROW_COLUMN, "home", col("offset") + col("shift"))
    return assigned.filter(~is_underfull).drop("fill").union(reassigned)


def pack_sizes(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack by best-fit decreasing and return each item's bin and offset, and each bin's load."""
    unique_sizes, counts = np.unique(sizes[sizes > 0], return_counts=True)
    plan = [*best_fit_decreasing(zip(unique_sizes.tolist(), counts.tolist()), capacity)]
    bin_ids, item_counts = np.array([*plan, (0, np.count_nonzero(sizes == 0))]).T
    bins = np.empty(len(sizes), np.int64)
    bins[np.argsort(-sizes, kind="stable")] = np.repeat(bin_ids, item_counts)
    bin_loads = np.bincount(bins, sizes).astype(np.int64)
    bin_order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(bins)
    offsets[bin_order] = sizes_to_offsets(sizes[bin_order])[:-1]
    return bins, offsets - sizes_to_offsets(bin_loads)[bins], bin_loads
