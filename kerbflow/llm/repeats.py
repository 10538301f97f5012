"""Exact substring deduplication using a bucketed suffix array.

A byte window is a repeat if an identical window starts earlier in the corpus. Identical windows are
adjacent in a suffix array, but a global sort of all suffixes would shuffle the text many times
over. Identical windows share an anchor, so suffixes are bucketed by anchor and sorted per bucket:

1. Count the anchors. A suffix with a unique anchor has no duplicate and does not need sorting.
2. Bucket the remaining suffixes by anchor, with consecutive suffixes sharing one piece of text.
   Pieces are deduplicated map-side, and oversized buckets are split using longer anchors, so
   heavily repeated texts or lines do not cause skew.
3. Sort each bucket with deep-shallow sorting and find the first occurrence in each group of
   identical windows. All other windows from step 2 are repeats.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from kerbflow.errors import ConfigurationError
from kerbflow.llm.anchors import MAX_WINDOW, stretches, compute_anchor_spans
from kerbflow.llm.batches import (
    slice_by_size,
    flatten_bytes,
    sizes_to_offsets,
    set_default_arrow_batch_limit,
    concat_ranges,
    find_run_starts,
    rebatch_by_key,
)
from kerbflow.llm.columns import ROW_COLUMN, unpack_row, encode_utf8, pack_row
from kerbflow.llm.suffix_sort import sort_suffixes
from kerbflow.operators.joins import lookup
from kerbflow.operators.skew import get_shuffle_partitions
from kerbflow.sources.scratch import short_lived_shuffles, snapshot, temporary_snapshot

SPANS_COLUMN = "repeated_spans"

# Composite key that identifies and orders documents: the id, then a hash of the text.
_DOCUMENT_KEYS = ["doc", "variant"]
_PIECE_SCHEMA = "anchor bigint, doc bigint, variant bigint, start int, body binary"
_MAX_ID = 2**63 - 1
_SUFFIXES_PER_SORT = 1 << 16
_MIN_PIECES_TO_SPLIT = 500
_BYTES_PER_BATCH = 4 << 20


def with_repeated_spans(
    docs: DataFrame,
    window: int = 100,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    bucket_suffixes: int = 1 << 17,
) -> DataFrame:
    """Add ``repeated_spans``: the maximal UTF-8 byte ranges ``(start, stop)`` covered by repeats.

    A repeat is a ``window``-byte substring that also occurs earlier in the same document or in one
    with a smaller id. Matches may overlap but never cross documents. Null texts and texts shorter
    than the window have no repeats. Null ids sort last. Different texts with the same id are
    ordered by hash, and rows with the same id and text count as one document and get the same
    spans. A bucket is split if it exceeds ``bucket_suffixes`` or the average load per task.
    Texts are never truncated, and empty input returns an empty DataFrame.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ConfigurationError(f"the window must be from 1 to {MAX_WINDOW} bytes")
    set_default_arrow_batch_limit(docs.sparkSession)
    key_columns = {
        "doc": coalesce(col(id_column).cast("bigint"), lit(_MAX_ID)),
        "variant": xxhash64(text),
    }
    texts = docs.select(*key_columns.values(), encode_utf8(text)).toDF(
        *_DOCUMENT_KEYS, "body"
    )
    anchor_lengths = _anchor_lengths(window)
    with short_lived_shuffles(docs.sparkSession):
        row_keys, shared_ranges = _find_shared_anchor_ranges(
            texts, window, anchor_lengths[0]
        )
        # Skip later copies of a document, since deduplication would drop all of their pieces.
        earliest_copies = shared_ranges.filter("is_earliest_copy").drop(
            "is_earliest_copy"
        )
        candidates = lookup(
            texts, earliest_copies, _DOCUMENT_KEYS, like=row_keys
        ).withColumn("start", lit(0))
        first_occurrences = _originals(
            _bucket_pieces(candidates, window, anchor_lengths, bucket_suffixes), window
        )
        spans = _build_repeated_spans(
            col("stretches.first"), col("stretches.windows"), col("runs"), window
        )
        doc_spans = shared_ranges.join(
            first_occurrences, _DOCUMENT_KEYS, "left"
        ).select(*_DOCUMENT_KEYS, spans.alias(SPANS_COLUMN))
        doc_spans = snapshot(doc_spans).filter(F.size(SPANS_COLUMN) > 0)
    joined = lookup(
        pack_row(docs, **key_columns), doc_spans, _DOCUMENT_KEYS, "left", like=row_keys
    )
    empty_spans = array().cast(doc_spans.schema[SPANS_COLUMN].dataType)
    return unpack_row(
        joined.withColumn(SPANS_COLUMN, coalesce(SPANS_COLUMN, empty_spans)),
        SPANS_COLUMN,
    )


def remove_spans(
    text: str = "text", spans: str = SPANS_COLUMN, *, whole_characters: bool = False
) -> Column:
    """Return the text's bytes with the spans removed, optionally dropping partial characters."""

    @arrow_udf("binary")
    def remove_byte_ranges(
        bodies: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        cleaned = []
        for body, span_starts, span_stops in zip(
            bodies, starts.to_pylist(), stops.to_pylist()
        ):
            data = body.as_py()
            parts = (
                data[start:stop]
                for start, stop in zip([0, *span_stops], [*span_starts, None])
            )
            if whole_characters and span_starts:
                parts = (part.decode(errors="ignore").encode() for part in parts)
            cleaned.append(b"".join(parts))
        return pa.array(cleaned, pa.binary())

    return remove_byte_ranges(
        encode_utf8(text), col(spans)["start"], col(spans)["stop"]
    )


def drop_repeated_passages(
    docs: DataFrame, window: int = 100, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans` from each text, keeping all columns.

    Characters split by a span boundary are removed, and fully repeated documents are dropped.
    Null and empty texts are unchanged, and empty input returns an empty DataFrame.
    """
    packed = pack_row(docs, doc_id=col(id_column), text=col(text))
    packed = packed.withColumn(ROW_COLUMN, col(ROW_COLUMN).dropFields(text))
    has_no_repeats = F.size(SPANS_COLUMN) == 0
    removed_bytes = aggregate(
        SPANS_COLUMN, lit(0), lambda total, span: total + span["stop"] - span["start"]
    )
    remaining_text = remove_spans(whole_characters=True).cast("string")
    retained_docs = with_repeated_spans(packed, window).filter(
        has_no_repeats | (removed_bytes < octet_length("text"))
    )
    cleaned_text = when(has_no_repeats, col("text")).otherwise(remaining_text)
    columns = {name: col(ROW_COLUMN)[name] for name in docs.columns} | {
        text: cleaned_text
    }
    return retained_docs.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _anchor_lengths(window: int) -> list[int]:
    """Return about 1/3, 2/3 and all of the window length. Multiples of 8 bytes hash fastest."""
    thirds = (max(1, window * numerator // 3) for numerator in (1, 2))
    return sorted({*(length // 8 * 8 or length for length in thirds), window})


def _find_shared_anchor_ranges(
    texts: DataFrame, window: int, anchor: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's document key and, per document, any ``stretches`` with a shared anchor."""
    digest = unhex(sha2("body", 256)).alias("digest")
    anchored = texts.select(
        *_DOCUMENT_KEYS, digest, stretches("body", window, anchor).alias("stretches")
    )
    # A row id is more compact than the document key, and is stable once materialised.
    with temporary_snapshot(
        anchored.withColumn("row", monotonically_increasing_id())
    ) as indexed:
        anchor_ranges = indexed.select("row", inline("stretches"))
        anchor_counts = anchor_ranges.groupBy("anchor").agg(
            F.sum(col("recurs").cast("int") + 1).alias("seen")
        )
        shared_ranges = (
            lookup(
                anchor_ranges.drop("recurs"),
                anchor_counts.filter("seen > 1"),
                "anchor",
                "left_semi",
            )
            .repartition("row")
            .groupBy("row")
            .agg(collect_list(struct("anchor", "first", "windows")).alias("stretches"))
        )
        row_keys = snapshot(indexed.drop("stretches"))
        doc_id_bounds = row_keys.groupBy("digest").agg(F.min("doc"), F.max("doc"))
        duplicate_digests = snapshot(
            doc_id_bounds.toDF("digest", "earliest", "latest").filter(
                "earliest < latest"
            )
        )
        documents = (
            lookup(row_keys, duplicate_digests, "digest", "left")
            .groupBy(
                *_DOCUMENT_KEYS,
                expr("(doc = earliest) IS NOT FALSE").alias("is_earliest_copy"),
            )
            .agg(F.min("row").alias("row"))
        )
        return row_keys, snapshot(documents.join(shared_ranges, "row").drop("row"))


def _bucket_pieces(
    texts: DataFrame,
    window: int,
    anchor_lengths: list[int],
    most: int,
    max_pieces: int | None = None,
) -> DataFrame:
    """Split texts into pieces bucketed by anchor, keeping the first occurrence of each piece.

    Uses the ``stretches`` column if present, otherwise the full text. The last anchor length equals
    the window size, at which point each bucket holds a single piece.
    """
    anchor_length, *remaining_lengths = anchor_lengths

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_ranges = "stretches" in batch.column_names
            anchor_ranges = (
                batch["stretches"]
                if has_ranges
                else compute_anchor_spans(batch["body"], window, anchor_length)
            )
            yield from _extract_pieces(batch, anchor_ranges, window)

    pieces = snapshot(
        texts.mapInArrow(split_into_pieces, _PIECE_SCHEMA)
        .groupBy("anchor", "body")
        .agg(F.min(struct(*_DOCUMENT_KEYS, "start")).alias("earliest"))
        .select("anchor", "earliest.*", "body")
    )
    if not remaining_lengths:
        return pieces
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    max_pieces = max_pieces or max(
        pieces.count() // num_partitions, _MIN_PIECES_TO_SPLIT
    )
    is_oversized = (F.sum(F.length("body") - window + 1) > most) | (
        count("*") > max_pieces
    )
    bucket_flags = pieces.groupBy("anchor").agg(is_oversized.alias("crowded"))
    skewed_anchors = snapshot(bucket_flags.filter("crowded").select("anchor"))
    if skewed_anchors.isEmpty():
        return pieces
    skewed_pieces = lookup(pieces, skewed_anchors, "anchor", "left_semi")
    rebucketed = _bucket_pieces(
        skewed_pieces, window, remaining_lengths, most, max_pieces
    )
    return lookup(pieces, skewed_anchors, "anchor", "left_anti").unionByName(rebucketed)


def _extract_pieces(
    batch: pa.RecordBatch, anchor_ranges: pa.ListArray, window: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_bytes(batch["body"])
    view = memoryview(data)
    flat_ranges = anchor_ranges.flatten()
    row_indices = anchor_ranges.value_parent_indices().to_numpy()
    range_starts = flat_ranges.field("first")
    starts = batch["start"].to_numpy()[row_indices] + range_starts.to_numpy()
    buffer_offsets = offsets[row_indices] + range_starts.to_numpy()
    sizes = flat_ranges.field("windows").to_numpy() + window - 1
    for chunk in slice_by_size(sizes, _BYTES_PER_BATCH):
        extents = zip(buffer_offsets[chunk].tolist(), sizes[chunk].tolist())
        yield pa.record_batch(
            {
                "anchor": flat_ranges.field("anchor")[chunk],
                **{
                    name: batch[name].take(row_indices[chunk])
                    for name in _DOCUMENT_KEYS
                },
                "start": starts[chunk],
                "body": pa.array(
                    [bytes(view[offset : offset + size]) for offset, size in extents]
                ),
            }
        )


def _originals(pieces: DataFrame, window: int) -> DataFrame:
    """Return each document's first-occurrence windows as ``runs`` of ``(first, windows)``."""

    def find_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            bucket_offsets = np.append(
                find_run_starts(batch["anchor"].to_numpy()), batch.num_rows
            )
            suffix_counts = np.diff(
                flatten_bytes(batch["body"])[1][bucket_offsets]
                - bucket_offsets * (window - 1)
            )
            for chunk in slice_by_size(suffix_counts, _SUFFIXES_PER_SORT):
                buckets = batch[
                    bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]
                ]
                yield _earliest_windows(buckets, suffix_counts[chunk], window)

    return (
        pieces.repartition(get_shuffle_partitions(pieces.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            find_first_occurrences, "doc bigint, variant bigint, first int, windows int"
        )
        .repartition(*_DOCUMENT_KEYS)
        .groupBy(_DOCUMENT_KEYS)
        .agg(collect_list(struct("first", "windows")).alias("runs"))
    )


def _earliest_windows(
    pieces: pa.RecordBatch, bucket_sizes: np.ndarray, window: int
) -> pa.RecordBatch:
    text, offsets = flatten_bytes(pieces["body"])
    doc, variant, start = (
        pieces[name].to_numpy() for name in (*_DOCUMENT_KEYS, "start")
    )
    sizes = np.diff(offsets)
    suffix_array, equals_previous = sort_suffixes(
        text, concat_ranges(offsets[:-1], sizes - window + 1), bucket_sizes, window
    )
    # Pieces never share a window position, so ranking them gives the corpus order of the windows.
    piece_ranks = np.repeat(np.argsort(np.lexsort((start, variant, doc))), sizes)
    earliest = (
        np.minimum.reduceat(
            piece_ranks[suffix_array] << 32 | suffix_array,
            np.flatnonzero(~equals_previous),
        )
        & 0xFFFFFFFF
    )
    earliest.sort()
    run_starts = np.flatnonzero(np.diff(earliest, prepend=-2) > 1)
    run_starts = np.union1d(run_starts, find_run_starts(piece_ranks[earliest]))
    piece_indices = np.searchsorted(offsets, earliest[run_starts], "right") - 1
    return pa.record_batch(
        {
            "doc": doc[piece_indices],
            "variant": variant[piece_indices],
            "first": (
                start[piece_indices] + earliest[run_starts] - offsets[piece_indices]
            ).astype(np.int32),
            "windows": np.diff(run_starts, append=len(earliest)).astype(np.int32),
        }
    )


def _build_repeated_spans(
    candidate_starts: Column,
    window_counts: Column,
    first_occurrences: Column,
    window: int,
) -> Column:
    """Return the byte ranges covered by candidate windows that are not first occurrences."""

    def encode_boundaries(
        run_starts: pa.Array, run_lengths: pa.Array
    ) -> list[np.ndarray]:
        starts = (
            run_starts.value_parent_indices().to_numpy() << 32
            | run_starts.flatten().to_numpy()
        )
        return [starts, starts + run_lengths.flatten().to_numpy()]

    @arrow_udf("array<struct<start: int, stop: int>>")
    def compute_spans(*runs: pa.Array) -> pa.Array:
        # First occurrences lie within the candidate runs, so boundaries that occur twice cancel.
        boundaries = np.concatenate(
            [*encode_boundaries(*runs[:2]), *encode_boundaries(*runs[2:])]
        )
        boundaries, counts = np.unique(boundaries, return_counts=True)
        starts, stops = boundaries[counts % 2 == 1].reshape(-1, 2).T + [
            [0],
            [window - 1],
        ]
        has_gap = np.append(starts, np.iinfo(np.int64).max) > np.append(-1, stops)
        starts = starts[has_gap[:-1]]
        stops = stops[has_gap[1:]]
        spans = [starts.astype(np.int32), stops.astype(np.int32)]
        offsets = sizes_to_offsets(
            np.bincount(starts >> 32, minlength=len(runs[0]))
        ).astype(np.int32)
        span_structs = pa.StructArray.from_arrays(spans, ["start", "stop"])
        return pa.ListArray.from_arrays(offsets, span_structs)

    return compute_spans(
        candidate_starts,
        window_counts,
        first_occurrences["first"],
        first_occurrences["windows"],
    )
