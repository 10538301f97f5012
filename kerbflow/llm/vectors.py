"""Top-k search over a sharded vector index, for query sets of any size.

Vectors are hash-partitioned by id into shards and queries into batches, both bounded in size and
written to storage. Each task scans its shards in place and streams the query batches directly from
their files. The index is therefore shuffled once, at build time, and a search shuffles only each
task's top matches per query. Nothing is broadcast, and duplicate vectors do not cause skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from kerbflow.llm.batches import concat_ranges, find_run_starts
from kerbflow.llm.files import locate
from kerbflow.operators.skew import get_shuffle_partitions
from kerbflow.sources.scratch import snapshot

Arrays = dict[str, np.ndarray]
# Parallel arrays of query ids, vector ids and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

# Total vector components per shard or query batch: 16 MB as doubles. Each batch is read once per
# shard, so smaller blocks are used only when task slots would otherwise sit idle.
BLOCK_COMPONENTS = 1 << 21
_MIN_BLOCK_FRACTION = 1 / 4


@dataclass(frozen=True)
class VectorBlocks:
    """A materialised ``(block, arrays)`` table in which each row holds one of ``count`` blocks."""

    table: DataFrame
    count: int


def finite_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return double-precision ``(id, vector)`` rows with a non-null id and all components finite."""

    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < math.inf, lit(False))

    typed_df = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    return typed_df.filter(col("id").isNotNull() & forall("vector", is_finite))


def measure_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum length (at least 1)."""
    count, width = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return count, width or 1


def build_vector_blocks(
    vectors: DataFrame,
    shape: tuple[int, int],
    block_components: int,
    encode: Callable[[np.ndarray], Arrays] | None = None,
) -> VectorBlocks:
    """Store vectors of the given ``shape`` as blocks of ``ids``, ``vectors`` and ``encode`` output.

    Short vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    """
    num_rows, width = shape
    full_blocks = num_rows * width / block_components
    parallelism = min(
        full_blocks / _MIN_BLOCK_FRACTION, get_shuffle_partitions(vectors.sparkSession)
    )
    num_blocks = math.ceil(max(1, full_blocks, parallelism))

    def pack_block(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        vector_array = group["vector"].combine_chunks()
        components = vector_array.flatten().to_numpy()
        matrix = np.zeros((len(vector_array), width), components.dtype)
        matrix[np.arange(width) < vector_array.value_lengths().to_numpy()[:, None]] = (
            components
        )
        buffer = BytesIO()
        encoded = encode(matrix) if encode else {}
        np.savez(
            buffer,
            ids=group["id"].to_numpy(),
            vectors=_downcast_lossless(matrix),
            **encoded,
        )
        return pa.table({"block": group["block"][:1], "arrays": [buffer.getvalue()]})

    blocks = (
        vectors.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("block", pmod(xxhash64("id"), lit(num_blocks)).cast("int"))
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, "block int, arrays binary")
    )
    return VectorBlocks(snapshot(blocks), num_blocks)


def _downcast_lossless(matrix: np.ndarray) -> np.ndarray:
    """Downcast to float32 if no precision is lost."""
    with np.errstate(over="ignore"):
        downcast = matrix.astype(np.float32)
    return downcast if np.array_equal(downcast, matrix) else matrix


def _unpack_block(block: pa.BinaryScalar) -> Arrays:
    arrays = dict(np.load(BytesIO(block.as_py())))
    return arrays | {"vectors": arrays["vectors"].astype(np.float64)}


def search_blocks(
    shards: VectorBlocks,
    queries: VectorBlocks,
    search: Callable[[Arrays, Arrays], Iterable[Matches]],
    k: int,
    score_type: str,
) -> DataFrame:
    """Merge ``search(shard, batch)`` results into top-k ``(query_id, rank, vec_id, score)`` rows."""
    query_files = sorted(map(unquote, queries.table.inputFiles()))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            _unpack_block(block) for batch in batches for block in batch["arrays"]
        ):
            for query_batch in _read_blocks(query_files):
                for matches in search(shard, query_batch):
                    yield pa.record_batch(
                        list(matches), ["query_id", "vec_id", "score"]
                    )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        shards.table.coalesce(get_shuffle_partitions(shards.table.sparkSession))
        .mapInArrow(
            search_partition, f"query_id bigint, vec_id bigint, score {score_type}"
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _read_blocks(files: Iterable[str]) -> Iterator[Arrays]:
    for file_system, path in map(locate, files):
        with file_system.open_input_file(path) as file:
            for row in pq.ParquetFile(file).iter_batches(
                1, columns=["arrays"], use_threads=False
            ):
                yield _unpack_block(row["arrays"][0])


def top_k_matches(matches: Matches, k: int) -> Matches:
    """Return the ``k`` highest-scoring matches per query, breaking ties by smaller vector id."""
    query_ids, vec_ids, scores = matches
    order = np.lexsort((vec_ids, -scores, query_ids))
    run_starts = find_run_starts(query_ids[order])
    top_indices = order[
        concat_ranges(run_starts, np.minimum(np.diff(run_starts, append=len(order)), k))
    ]
    return query_ids[top_indices], vec_ids[top_indices], scores[top_indices]


def resize_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad each row for a dot product with vectors of length ``width``."""
    return np.pad(matrix[:, :width], [(0, 0), (0, max(0, width - matrix.shape[1]))])
