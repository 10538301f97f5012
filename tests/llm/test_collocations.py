import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm.collocations.counting import (
    MemoryLimits,
    PhraseCounts,
    count_phrases,
    assign_prefix_partitions,
)
from kerbflow.llm.collocations.hat_trie import HatTrie, decode_keys, encode_keys
from kerbflow.llm.collocations.scoring import COLLOCATIONS_SQL, top_collocations
from kerbflow.llm.collocations.terms import SharedTerms
from kerbflow.llm.queries import phrase_collocations
from kerbflow.sources.values import values_frame
from tests.llm.support import (
    assert_equals_sql,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_folder


def corpus():
    """Generate ``(text, lang)`` rows from a small vocabulary so that phrases repeat."""
    rng = random.Random(5)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "x\x00",
        "w" * 70,
        "new\tyork",
        "in spite of it",
        ".",
        "\r",
    ]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(30)]
    texts += [text for _, text in edge_case_rows()] + ["ha " * 50]
    return [(text, rng.choice(["en", "pt BR", "", "und", None])) for text in texts]


def reference_counts(rows, max_words):
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = [word.decode() for word in segment.split()]
            for start in range(len(words)):
                for stop in range(start + 1, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:stop])
                    ] += 1
    return counts


def test_trie_bursts_on_frequent_words_and_drains_in_sorted_order():
    ids = np.random.default_rng(1).zipf(1.6, (30_000, 4)) % 70_000
    trie = HatTrie(4, burst_entries=64)
    for batch in np.array_split(ids, 7):
        trie.add(encode_keys(batch), np.ones(len(batch), np.int64))
    expected = sorted(Counter(map(tuple, ids.tolist())).items())
    assert (trie.height, trie.size) == (4, len(expected))
    containers = list(trie.drain())
    assert max(len(keys) for keys, _ in containers) <= 64
    keys, counts = map(np.concatenate, zip(*containers))
    assert (
        list(zip(map(tuple, decode_keys(keys).tolist()), counts.tolist())) == expected
    )


def test_windows_with_hot_bigram_prefix_are_spread_across_partitions():
    shared_terms = SharedTerms(
        pa.array([b"%d en" % n for n in range(5000)]), 2, False, False
    )
    ids = np.array([(1, 2, 3 + n // 2, 3 + n % 2) for n in range(8000)])
    partitions = assign_prefix_partitions(
        ids, pa.array([], pa.binary()), shared_terms, 20
    )
    assert np.bincount(partitions).max() < 600
    assert (partitions[::2] == partitions[1::2]).all()


@pytest.mark.parametrize(
    "limits, max_words",
    [
        (MemoryLimits(), 4),
        (
            MemoryLimits(
                shared_terms=3,
                burst_entries=50,
                trie_entries=100,
                partition_windows=900,
            ),
            5,
        ),
        (
            MemoryLimits(
                shared_terms=6, burst_entries=200, trie_entries=1, partition_windows=60
            ),
            4,
        ),
    ],
    ids=["all_shared", "few_shared", "all_hot"],
)
def test_counts_are_exact_regardless_of_memory_limits(spark, limits, max_words):
    rows = corpus()
    docs_df = with_conflicting_columns(
        values_frame(spark, rows, "text string, lang string")
    )
    counts = count_phrases(docs_df, max_words, min_count=3, limits=limits)
    expected_counts = reference_counts(rows, max_words)
    expected_totals = Counter()
    assert collect_sorted_rows(counts.phrases) == sorted(
        (*key, n) for key, n in expected_counts.items() if n >= 3
    )
    for (lang, _), n in reference_counts(rows, 1).items():
        expected_totals[lang] += n
    assert dict(collect_sorted_rows(counts.totals)) == expected_totals


def test_scores_match_hand_computed_values_with_ties_and_large_counts(
    spark, as_if_large
):
    scale = 10**16
    base_counts = {"a": 100, "b": 200, "c": 60, "a b": 50, "b c": 51, "a b c": 40}
    base_counts |= {
        "x": 70,
        "y": 70,
        "z": 60,
        "x y": 70,
        "y z": 60,
        "x y z": 39,
        "y x": 70,
    }
    phrases = [("en", phrase, n * scale) for phrase, n in base_counts.items()]
    counts = PhraseCounts(
        values_frame(spark, phrases, "lang string, phrase string, occurrences bigint"),
        values_frame(spark, [("en", 900 * scale), ("fr", 5)], "lang string, n bigint"),
    )
    expected = [
        ("x y", 70, 70, 70, 1_000_000),
        ("y x", 70, 70, 70, 1_000_000),
        ("y z", 60, 70, 60, 923_076),
        ("x y z", 39, 70, 60, 600_000),
        ("a b c", 40, 100, 51, 529_801),
        ("b c", 51, 200, 60, 392_307),
    ]
    assert collect_sorted_rows(top_collocations(counts)) == [
        ("en", rank, phrase, *(n * scale for n in (*frequencies, 900)), score)
        for rank, (phrase, *frequencies, score) in enumerate(expected, start=1)
    ]
    assert collect_sorted_rows(top_collocations(counts, top=1), "phrase") == [("x y",)]


def test_query_matches_reference_sql(spark):
    input_dir = sample_folder("sf0.01")
    assert_equals_sql(
        phrase_collocations(spark, input_dir), COLLOCATIONS_SQL, input_dir, "documents"
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, " ."), (4, "said once")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert top_collocations(count_phrases(documents(spark, rows))).collect() == []
