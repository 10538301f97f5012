"""Exact training token counts and the mapping from tokens to network symbols.

The most frequent words get their own symbols. Every other word, including unseen ones, maps to the
symbol of its spelling group (a hash bucket) and gets a share of that symbol's probability
proportional to its smoothed count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from kerbflow.llm.batches import to_binary_array, flatten_bytes, slice_texts
from kerbflow.llm.words import scrambled, split_words
from kerbflow.sources.scratch import snapshot

# Additive smoothing constant, applied to every word including unseen ones.
SMOOTHING = 0.5

_GROUP_BITS = 10
_MAX_VOCAB_WORD_LENGTH = 64
_TEXT_BYTES_PER_BATCH = 4 << 20


def tokenize_batches(
    texts: pa.Array,
) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
    """Lowercase A-Z and tokenize with :func:`split_words`, in batches of complete texts."""
    for batch_slice in slice_texts(texts, _TEXT_BYTES_PER_BATCH):
        data, offsets = flatten_bytes(texts[batch_slice])
        is_upper = (data >= ord("A")) & (data <= ord("Z"))
        yield split_words(
            to_binary_array(data + is_upper * np.uint8(ord("a") - ord("A")), offsets)
        )


def hash_spelling_groups(words: pa.Array) -> np.ndarray:
    """Hash each word's first two bytes, plus its last byte if that sorts before ``a``."""
    data, offsets = flatten_bytes(words)
    data = np.pad(data, (0, 2))
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    first, second, last = data[[starts, starts + 1, offsets[1:] - 1]].astype(np.uint64)
    key = (first << 16 | second * (sizes > 1) << 8 | last * (last < ord("a"))) * (
        sizes > 0
    )
    return (scrambled(scrambled(key)) >> np.uint64(64 - _GROUP_BITS)).astype(np.int32)


@dataclass(frozen=True)
class WordList:
    """The bounded subset of the vocabulary that is broadcast to every task.

    ``counts`` and ``symbols`` align with ``words``. ``masses`` holds each symbol's smoothed count.
    """

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    group_symbols: np.ndarray
    masses: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is -1 for words not in the list."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        fallback_symbols = self.group_symbols[hash_spelling_groups(words)]
        symbols = np.where(indices >= 0, self.symbols[indices], fallback_symbols)
        return symbols, np.where(indices >= 0, self.counts[indices], -1)


@dataclass(frozen=True)
class Vocabulary:
    """A persisted ``(word, count)`` table, with totals of ``tokens`` and ``distinct`` words."""

    table: DataFrame
    tokens: int
    distinct: int
    common: WordList

    @classmethod
    def count(
        cls, texts: DataFrame, word_symbols: int | None, listed_words: int
    ) -> "Vocabulary":
        """Count all tokens in the binary ``text`` column and collect the most frequent words.

        The word list is limited to ``max(listed_words, word_symbols)`` words, or holds every word
        if ``word_symbols`` is None.
        """
        partial_counts = texts.select("text").mapInArrow(
            _counts, "word binary, spelling int, n bigint"
        )
        table = snapshot(
            partial_counts.groupBy("word", "spelling").agg(F.sum("n").alias("count"))
        )
        group_stats = (
            table.groupBy("spelling").agg(F.sum("count"), F.count("*")).collect()
        )
        group_ids, tokens, distinct = np.array(group_stats, np.int64).reshape(-1, 3).T
        group_masses = np.full(1 << _GROUP_BITS, SMOOTHING)
        group_masses[group_ids] += tokens + SMOOTHING * distinct
        top_words = (
            _most_frequent_words(table, max(listed_words, word_symbols))
            if word_symbols
            else table
        )
        word_counts = top_words.select("word", "count").toArrow()
        sorted_counts = word_counts.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        common_words = _build_vocabulary(sorted_counts, group_masses, word_symbols)
        return cls(
            table.drop("spelling"), int(tokens.sum()), int(distinct.sum()), common_words
        )


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = [
            pa.table(
                {"word": words.dictionary, "n": np.bincount(words.indices.to_numpy())}
            )
            for words, _ in tokenize_batches(batch["text"])
        ]
        by_word = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
        word_counts = by_word.aggregate([("n", "sum")])
        for chunk in word_counts.to_batches():
            groups = hash_spelling_groups(chunk["word"])
            yield pa.record_batch(
                {"word": chunk["word"], "spelling": groups, "n": chunk["n_sum"]}
            )


def _most_frequent_words(table: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short words, plus the end-of-document token.

    Words tied at the cutoff count are all excluded.
    """
    short_words = table.filter(length("word") <= _MAX_VOCAB_WORD_LENGTH)
    cutoff_count = 0
    histogram = short_words.groupBy("count").agg(F.count("*")).orderBy(desc("count"))
    for count, num_words in histogram.take(limit + 1):
        if (limit := limit - num_words) < 0:
            cutoff_count = count
            break
    return short_words.filter((col("count") > cutoff_count) | (length("word") == 0))


def _build_vocabulary(
    word_counts: pa.Table, group_masses: np.ndarray, word_symbols: int | None
) -> WordList:
    """Assign symbol ids: the end-of-document token first, then by descending smoothed count."""
    is_end = pc.equal(pc.binary_length(word_counts["word"]), 0)
    end_rows = word_counts.filter(is_end)
    word_rows = word_counts.filter(pc.invert(is_end))
    words = pa.concat_arrays(
        [pa.array([b""]), *word_rows["word"].cast(pa.binary()).chunks]
    )
    counts = np.append(
        sum(end_rows["count"].to_pylist()), word_rows["count"].to_numpy()
    )
    groups = hash_spelling_groups(words)
    word_masses = counts[:word_symbols] + SMOOTHING
    assigned_masses = np.bincount(
        groups[: len(word_masses)],
        word_masses * (word_masses > SMOOTHING),
        len(group_masses),
    )
    masses = np.concatenate([word_masses, group_masses - assigned_masses])
    order = np.append(0, 1 + np.argsort(-masses[1:], kind="stable"))
    symbol_ids = np.argsort(order).astype(np.min_scalar_type(len(order)))
    dedicated_symbols, group_symbols = np.split(symbol_ids, [len(word_masses)])
    symbols = np.concatenate(
        [dedicated_symbols, group_symbols[groups[len(word_masses) :]]]
    )
    return WordList(words, counts, symbols, group_symbols, masses[order])
