"""Exact counts of all frequent phrases (n-grams) in bounded memory.

The first pass counts words. In the second, each task uses a HAT-trie to count *windows*: the
longest phrase starting at each word. A full trie spills its subtrees as one sorted run per prefix
partition. After a partition's runs are merged, windows that start with the same phrase are
contiguous, and their counts sum to that phrase's count.

A word is hot if it could fill half a partition. To limit skew, a window is partitioned by its
prefix through the first non-hot word, so a subtree's size is bounded by that word's frequency. Only
phrases made entirely of hot words span several partitions, and their partial counts are summed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from kerbflow.errors import ConfigurationError
from kerbflow.llm.batches import (
    flatten_bytes,
    set_default_arrow_batch_limit,
    find_run_starts,
)
from kerbflow.llm.collocations.hat_trie import (
    WORD_ID_DTYPE,
    HatTrie,
    decode_keys,
    encode_keys,
    hash_keys,
)
from kerbflow.llm.collocations.terms import (
    BREAK_ID,
    TrieVocabulary,
    SharedTerms,
    is_word,
    split_terms,
)
from kerbflow.llm.columns import encode_utf8
from kerbflow.llm.words import hash_strings
from kerbflow.operators.skew import get_shuffle_partitions
from kerbflow.sources.scratch import short_lived_shuffles, snapshot

UNKNOWN_LANGUAGE = "und"

_PHRASE_SCHEMA = "terms array<binary>, occurrences bigint"
_RUN_SCHEMA = (
    "prefix_partition int, windows binary, counts binary, own_terms array<binary>"
)


class MemoryLimits(NamedTuple):
    """Limits on per-task memory use. They do not affect the resulting counts."""

    shared_terms: int = 1 << 19
    burst_entries: int = 1 << 15
    trie_entries: int = 1 << 20
    partition_windows: int = 1 << 20


class PhraseCounts(NamedTuple):
    """Counts of ``phrases`` as ``(lang, phrase, occurrences)`` and word ``totals`` as ``(lang, n)``."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    text: str = "text",
    lang: str = "lang",
    limits: MemoryLimits = MemoryLimits(),
) -> PhraseCounts:
    """Count phrases of 1 to ``max_words`` words seen at least ``min_count`` times in a language.

    Only ASCII letters are lowercased. Text is split into segments on punctuation and line breaks,
    then into words on spaces and tabs. Overlapping occurrences and duplicate rows are counted. Null
    text is treated as empty and a null language as ``und``. Long texts are not truncated, and input
    without words produces no rows.
    """
    if max_words < 2 or min(min_count, *limits) < 1:
        raise ConfigurationError(
            "phrases need 2 words or more, and counts and limits 1 or more"
        )
    spark = docs.sparkSession
    set_default_arrow_batch_limit(spark)
    language = coalesce(col(lang).cast("string"), lit(UNKNOWN_LANGUAGE)).cast("binary")
    texts = docs.select(encode_utf8(text).alias("text"), language.alias("lang"))
    total_occurrences = F.sum("occurrences").alias("occurrences")
    with short_lived_shuffles(spark):
        partial_counts = texts.mapInArrow(
            _count_terms, "term binary, occurrences bigint"
        )
        term_counts = snapshot(partial_counts.groupBy("term").agg(total_occurrences))
        frequent_terms = term_counts.filter(col("occurrences") >= min_count)
        ngrams = _count_ngrams(texts, frequent_terms, max_words, min_count, limits)
        ngrams = (
            ngrams.groupBy("terms")
            .agg(total_occurrences)
            .filter(col("occurrences") >= min_count)
        )
        phrases = snapshot(_decode_phrases(ngrams.union(_to_unigrams(frequent_terms))))
    totals = (
        _decode_phrases(_to_unigrams(term_counts))
        .groupBy("lang")
        .agg(F.sum("occurrences").alias("n"))
    )
    return PhraseCounts(phrases, snapshot(totals))


def _to_unigrams(term_counts: DataFrame) -> DataFrame:
    return term_counts.select(array("term").alias("terms"), "occurrences")


def _decode_phrases(phrases: DataFrame) -> DataFrame:
    return phrases.withColumn("terms", col("terms").cast("array<string>")).selectExpr(
        "substring(terms[0], instr(terms[0], ' ') + 1) AS lang",
        "array_join(transform(terms, term -> substring_index(term, ' ', 1)), ' ') AS phrase",
        "occurrences",
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for terms, term_indices in split_terms(batches):
        term_counts = pa.record_batch(
            {"term": terms, "occurrences": np.bincount(term_indices)}
        )
        yield term_counts.filter(is_word(terms))


def _count_ngrams(
    texts: DataFrame,
    frequent_terms: DataFrame,
    max_words: int,
    min_count: int,
    limits: MemoryLimits,
) -> DataFrame:
    """Return partial ``(terms, occurrences)`` counts whose sums are exact for frequent phrases."""
    max_windows = frequent_terms.agg(F.sum("occurrences")).first()[0] or 0
    num_tasks = get_shuffle_partitions(texts.sparkSession)
    num_partitions = num_tasks * (
        1 + max_windows // (num_tasks * limits.partition_windows)
    )
    shared_vocab = SharedTerms.choose(
        frequent_terms, limits.shared_terms, max_windows // (2 * num_partitions)
    )
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(shared_vocab)

    def spill_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trie, local_terms in _build_tries(
            batches, broadcast_vocab.value, max_words, limits
        ):
            yield from _emit_sorted_runs(
                trie, local_terms, broadcast_vocab.value, num_partitions
            )

    def merge_partition(runs: pa.Table) -> pa.Table:
        return _extract_phrases(
            *_merge_runs(runs, broadcast_vocab.value, max_words),
            broadcast_vocab.value,
            min_count
        )

    runs = texts.mapInArrow(spill_runs, _RUN_SCHEMA).repartitionById(
        num_tasks, "prefix_partition"
    )
    return runs.groupBy("prefix_partition").applyInArrow(
        merge_partition, _PHRASE_SCHEMA
    )


def _build_tries(
    batches: Iterator[pa.RecordBatch],
    shared_vocab: SharedTerms,
    max_words: int,
    limits: MemoryLimits,
) -> Iterator[tuple[HatTrie, pa.Array]]:
    trie = HatTrie(max_words, limits.burst_entries)
    vocab = TrieVocabulary(shared_vocab)
    for terms, term_indices in split_terms(batches):
        keys = _build_window_keys(vocab.ids_of(terms)[term_indices], max_words)
        trie.add(keys, np.ones(len(keys), np.int64))
        if trie.size + vocab.own.nbytes // keys.itemsize >= limits.trie_entries:
            yield trie, vocab.own
            trie = HatTrie(max_words, limits.burst_entries)
            vocab = TrieVocabulary(shared_vocab)
    yield trie, vocab.own


def _build_window_keys(ids: np.ndarray, max_words: int) -> np.ndarray:
    """Build a key for each window of at least two words, padded with ``BREAK_ID``."""
    positions = np.flatnonzero((ids[:-1] != BREAK_ID) & (ids[1:] != BREAK_ID))
    windows = np.empty((len(positions), max_words), WORD_ID_DTYPE)
    for column in windows.T:
        column[:] = word_ids = ids[positions]
        positions += word_ids != BREAK_ID
    return encode_keys(windows)


def assign_prefix_partitions(
    ids: np.ndarray,
    local_terms: pa.Array,
    shared_vocab: SharedTerms,
    num_partitions: int,
) -> np.ndarray:
    """Return each window's partition id, consistent across tasks regardless of local term ids."""
    local_hashes = (hash_strings(*flatten_bytes(local_terms)) >> np.uint64(32)).astype(
        np.uint32
    )
    prefixes = np.concatenate(
        [np.arange(shared_vocab.first_own_id, dtype=np.uint32), local_hashes]
    )[ids]
    all_hot = np.ones(len(ids), bool)
    for depth in range(1, ids.shape[1]):
        all_hot &= shared_vocab.is_hot(ids[:, depth - 1])
        prefixes[:, depth] *= all_hot
    partition_ids = (hash_keys(prefixes) >> np.uint64(32)) % np.uint64(num_partitions)
    return partition_ids.astype(np.min_scalar_type(num_partitions))


def _emit_sorted_runs(
    trie: HatTrie, local_terms: pa.Array, shared_vocab: SharedTerms, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    keys, counts = map(np.concatenate, zip(*trie.drain()))
    partition_ids = assign_prefix_partitions(
        decode_keys(keys), local_terms, shared_vocab, num_partitions
    )
    order = np.argsort(partition_ids, kind="stable")
    runs = []
    for indices in np.split(order, find_run_starts(partition_ids[order]))[1:]:
        ids = decode_keys(keys.take(indices))
        is_local = ids >= shared_vocab.first_own_id
        used_indices, remapped_ids = np.unique(
            ids[is_local] - shared_vocab.first_own_id, return_inverse=True
        )
        ids[is_local] = shared_vocab.first_own_id + remapped_ids
        partition_id = int(partition_ids[indices[0]])
        runs.append(
            (
                partition_id,
                ids.tobytes(),
                counts[indices].tobytes(),
                local_terms.take(used_indices),
            )
        )
    if runs:
        column_types = pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.binary())
        columns = list(map(pa.array, zip(*runs), column_types))
        yield pa.record_batch(
            columns, ["prefix_partition", "windows", "counts", "own_terms"]
        )


def _merge_runs(
    runs: pa.Table, shared_vocab: SharedTerms, max_words: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Merge runs into sorted windows, their counts and a combined vocabulary with 1-based ids."""
    data, offsets = flatten_bytes(runs["windows"].combine_chunks())
    ids = data.view(WORD_ID_DTYPE).copy()
    terms_by_run = runs["own_terms"].combine_chunks()
    local_terms = terms_by_run.values.dictionary_encode()
    local_positions = np.flatnonzero(ids >= shared_vocab.first_own_id)
    run_indices = (
        np.searchsorted(offsets, local_positions * WORD_ID_DTYPE.itemsize, "right") - 1
    )
    term_indices = terms_by_run.offsets.to_numpy()[run_indices] + (
        ids[local_positions] - shared_vocab.first_own_id
    )
    ids[local_positions] = (
        shared_vocab.first_own_id + local_terms.indices.to_numpy()[term_indices]
    )
    keys = encode_keys(ids.reshape(-1, max_words))
    # NumPy's stable sort for byte strings detects presorted runs and merges them.
    order = np.argsort(keys, kind="stable")
    counts = flatten_bytes(runs["counts"].combine_chunks())[0].view(np.int64)
    terms = pa.concat_arrays([shared_vocab.terms, local_terms.dictionary])
    return decode_keys(keys.take(order)), counts[order], terms


def _extract_phrases(
    ids: np.ndarray,
    counts: np.ndarray,
    terms: pa.Array,
    shared_vocab: SharedTerms,
    min_count: int,
) -> pa.Table:
    tables = []
    prefix_changed = ids[1:, 0] != ids[:-1, 0]
    all_hot = shared_vocab.is_hot(ids[:, 0])
    for num_words, column in enumerate(ids.T[1:], start=2):
        prefix_changed |= column[1:] != column[:-1]
        all_hot &= shared_vocab.is_hot(column) & (num_words < ids.shape[1])
        group_starts = np.flatnonzero(np.append(True, prefix_changed))
        sums = np.add.reduceat(counts, group_starts)
        keep_mask = (column[group_starts] != BREAK_ID) & (
            (sums >= min_count) | all_hot[group_starts]
        )
        phrase_terms = terms.take(
            ids[group_starts[keep_mask], :num_words].astype(np.int64).ravel() - 1
        )
        phrases = pa.FixedSizeListArray.from_arrays(phrase_terms, num_words).cast(
            pa.list_(pa.binary())
        )
        tables.append(pa.table({"terms": phrases, "occurrences": sums[keep_mask]}))
    return pa.concat_tables(tables)
