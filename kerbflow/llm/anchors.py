"""Split text into spans of consecutive sliding windows that share an anchor.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash (Roberts et
al., Bioinformatics 2004). It depends only on the window's bytes, so identical windows have the same
anchor, and adjacent windows usually do too.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from kerbflow.llm.batches import flatten_bytes, sizes_to_offsets, find_run_starts
from kerbflow.llm.words import scrambled

_POSITION_BITS = 15
_WINDOWS_PER_STEP = 1 << (_POSITION_BITS - 1)
MAX_WINDOW = _WINDOWS_PER_STEP
_FIELDS = {"anchor": np.int64, "first": np.int32, "windows": np.int32, "recurs": bool}


def stretches(binary_col: str, window_size: int, anchor_size: int) -> Column:
    """Return an array of ``(anchor, first, windows, recurs)`` spans covering each window once.

    ``recurs`` is true if the anchor occurs more than once in the span. Otherwise the anchor has a
    different offset in each window, so all windows in the span are distinct.
    """

    @arrow_udf(
        "array<struct<anchor: bigint, first: int, windows: int, recurs: boolean>>"
    )
    def split_into_spans(texts: pa.Array) -> pa.Array:
        return compute_anchor_spans(texts, window_size, anchor_size)

    return split_into_spans(binary_col)


def compute_anchor_spans(
    texts: pa.Array, window_size: int, anchor_size: int
) -> pa.ListArray:
    """Compute the anchor spans of each value in a binary Arrow array. See :func:`stretches`."""
    data, offsets = flatten_bytes(texts)
    chunks, span_counts = [[np.zeros(0, dtype) for dtype in _FIELDS.values()]], []
    for text in np.split(data, offsets[1:-1]):
        chunk_starts = range(0, len(text) - window_size + 1, _WINDOWS_PER_STEP)
        chunk_spans = [
            _compute_chunk_spans(text, start, window_size, anchor_size)
            for start in chunk_starts
        ]
        chunks += chunk_spans
        span_counts.append(sum(len(chunk[0]) for chunk in chunk_spans))
    fields = (
        np.concatenate(arrays).astype(dtype)
        for arrays, dtype in zip(zip(*chunks), _FIELDS.values())
    )
    spans = pa.StructArray.from_arrays(list(fields), list(_FIELDS))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(span_counts).astype(np.int32), spans
    )


def _compute_chunk_spans(
    text: np.ndarray, start: int, window_size: int, anchor_size: int
) -> tuple:
    text = text[start : start + _WINDOWS_PER_STEP + window_size - 1]
    block_size = 8 if anchor_size >= 8 else 1
    blocks = np.ndarray(
        len(text) - block_size + 1, f"<u{block_size}", text, strides=1
    ).astype(np.uint64)
    hashes = scrambled(
        _sliding_window_reduce(
            lambda left, right: scrambled(left) + right, blocks, block_size, anchor_size
        )
    )
    # Pack the position into the low bits so a window's minimum hash also encodes its position.
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    packed_hashes = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_window_reduce(
        np.minimum, packed_hashes, 1, window_size - anchor_size + 1
    )
    run_starts = find_run_starts(minimizers)
    anchors = hashes[minimizers[run_starts] & position_mask].view(np.int64)
    anchor_bounds = np.append(find_run_starts(anchors), len(run_starts))
    offsets = np.append(run_starts, len(minimizers))[anchor_bounds]
    recurs = anchor_bounds[1:] - anchor_bounds[:-1] > 1
    return (
        anchors[anchor_bounds[:-1]],
        start + offsets[:-1],
        offsets[1:] - offsets[:-1],
        recurs,
    )


def _sliding_window_reduce(
    combine: Callable, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Extend sliding window aggregates from ``width`` to ``target_width`` positions by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
