"""Helpers for processing Arrow batches within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MB unless a limit is already configured.

    A task holds several off-heap copies of each batch. Spark's 64 MB default assumes narrow rows
    that never reach the limit, but batches of full documents do.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "8m")


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches, flushing once ``max_bytes`` or ``max_rows`` is reached."""
    buffer, num_bytes, num_rows = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_bytes = num_bytes + batch.nbytes
        num_rows = num_rows + batch.num_rows
        if num_bytes >= max_bytes or num_rows >= max_rows:
            combined = _concat_batches(buffer)
            buffer = []
            num_bytes = 0
            num_rows = 0
            yield combined
    if num_rows:
        yield _concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that rows with the same key stay in one batch."""
    buffer = []
    for batch in batches:
        if last_group_start := int(
            find_run_starts(batch[key].to_numpy()).max(initial=0)
        ):
            yield _concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``limit`` by at most their last item."""
    boundaries = [
        *find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices of roughly ``max_bytes`` each, without splitting any text."""
    return slice_by_size(np.diff(flatten_bytes(texts)[1]), max_bytes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
