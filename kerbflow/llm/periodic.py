"""Detect and collapse periodic runs (consecutively repeated word sequences) in text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrow_udf,
    col,
    expr,
    format_string,
    sha2,
    size,
    struct,
    transform,
    when,
)

from kerbflow.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    set_default_arrow_batch_limit,
    slice_texts,
)
from kerbflow.llm.columns import ROW_COLUMN, unpack_row, encode_utf8, pack_row
from kerbflow.llm.synchronising import Stretches, find_runs
from kerbflow.llm.words import split_words, word_end_offsets

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"
# The words are rescanned at every scale, so keep batches small enough for the CPU cache.
_TEXT_BYTES_PER_BATCH = 1 << 19


def with_periodic_runs(
    docs: DataFrame, min_words: int = 12, text_column: str = "text"
) -> DataFrame:
    """Add a ``runs`` array of ``(start, length, period)`` and a ``collapsed`` text column.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    periodic span whose length is at least ``min_words`` words and at least twice its smallest
    period. Runs may overlap or nest, and are sorted by start and then period. ``collapsed`` omits
    every word in a run after its first period and joins the rest with single spaces.

    A null or empty text has no runs and collapses to an empty string. Texts are searched without
    truncation, in O(n log n) time. Rows, including duplicates, are processed independently with no
    shuffle. Empty input produces empty output.
    """
    set_default_arrow_batch_limit(docs.sparkSession)

    @arrow_udf(_RESULT_SCHEMA)
    def detect_runs(texts: pa.Array) -> pa.Array:
        chunks = slice_texts(texts, _TEXT_BYTES_PER_BATCH)
        return pa.concat_arrays(
            [_detect_and_collapse_runs(texts[chunk], min_words) for chunk in chunks]
        )

    detected = pack_row(docs, found=detect_runs(encode_utf8(text_column)))
    collapsed = col("found.collapsed").cast("string").alias("collapsed")
    return unpack_row(
        detected.select(ROW_COLUMN, "found.runs", collapsed), "runs", "collapsed"
    )


def drop_periodic_runs(
    docs: DataFrame, min_words: int = 12, text_column: str = "text"
) -> DataFrame:
    """Truncate each run to its first period, leaving all other bytes of the text unchanged.

    Removes the same words as :func:`with_periodic_runs`, each with its preceding whitespace. Other
    line breaks and indentation are preserved, and texts without runs, including null and empty
    ones, are unchanged. Texts of any length are searched in full. All rows, including duplicates,
    and all other columns are preserved. Empty input produces empty output.
    """
    set_default_arrow_batch_limit(docs.sparkSession)

    @arrow_udf("binary")
    def trim_runs(texts: pa.Array) -> pa.Array:
        chunks = slice_texts(texts, _TEXT_BYTES_PER_BATCH)
        return pa.concat_arrays(
            [_remove_repeats(texts[chunk], min_words) for chunk in chunks]
        )

    return docs.withColumn(
        text_column,
        when(
            col(text_column).isNotNull(),
            trim_runs(encode_utf8(text_column)).cast("string"),
        ),
    )


def summarise_periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Report each document's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run go to the first, and its columns are null for a text without runs.
    See :func:`with_periodic_runs` for other edge cases.
    """
    runs_by_length = transform(
        "runs", lambda run: struct(-run.length, run.alias("run"))
    )
    lines = transform(
        "runs",
        lambda run: format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    return (
        with_periodic_runs(docs.select("doc_id", "text"), min_words)
        .withColumn("longest", array_min(runs_by_length)["run"])
        .select(
            "doc_id",
            size("runs").cast("bigint").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(array_join(lines, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def _find_word_runs(
    words: pa.DictionaryArray, word_counts: np.ndarray, min_words: int
) -> Stretches:
    # End each text with a unique sentinel so that runs cannot cross text boundaries.
    symbols = words.indices.to_numpy().copy()
    symbols[np.cumsum(word_counts) - 1] = len(words.dictionary) + np.arange(
        len(word_counts)
    )
    runs = find_runs(symbols, int(word_counts.max()))
    return runs.take(runs.stop - runs.start >= min_words)


def _remove_repeats(texts: pa.Array, min_words: int) -> pa.Array:
    words, word_counts = split_words(texts)
    keep_mask = ~_repeated_word_mask(
        _find_word_runs(words, word_counts, min_words), len(words)
    )
    byte_lengths = np.diff(word_end_offsets(texts), prepend=0)
    output_bytes = flatten_bytes(texts)[0][np.repeat(keep_mask, byte_lengths)]
    return to_binary_array(
        output_bytes,
        sizes_to_offsets(byte_lengths * keep_mask)[sizes_to_offsets(word_counts)],
    )


def _detect_and_collapse_runs(texts: pa.Array, min_words: int) -> pa.StructArray:
    words, word_counts = split_words(texts)
    text_offsets = sizes_to_offsets(word_counts)
    runs = _find_word_runs(words, word_counts, min_words)
    run_offsets = np.searchsorted(runs.start, text_offsets)
    start = runs.start - np.repeat(text_offsets[:-1], np.diff(run_offsets))
    run_structs = pa.StructArray.from_arrays(
        [start, runs.stop - runs.start, runs.period], ["start", "length", "period"]
    )
    keep_mask = ~_repeated_word_mask(runs, len(words))
    keep_mask[text_offsets[1:] - 1] = False
    keep_idx = np.flatnonzero(keep_mask)
    symbols = words.indices.to_numpy()
    output_words = _to_list_array(
        words.dictionary.take(symbols[keep_idx]),
        np.searchsorted(keep_idx, text_offsets),
    )
    return pa.StructArray.from_arrays(
        [_to_list_array(run_structs, run_offsets), pc.binary_join(output_words, b" ")],
        ["runs", "collapsed"],
    )


def _repeated_word_mask(runs: Stretches, num_words: int) -> np.ndarray:
    """Return a mask of the words that fall within a run, after its first period."""
    repeat_starts = np.bincount(runs.start + runs.period, minlength=num_words)
    return np.cumsum(repeat_starts - np.bincount(runs.stop, minlength=num_words)) > 0


def _to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
