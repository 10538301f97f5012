import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.llm import queries, repeats
from kerbflow.llm.repeats import (
    SPANS_COLUMN,
    drop_repeated_passages,
    with_repeated_spans,
)
from kerbflow.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_prose,
    sample_rows,
    write_folder,
)
from tests.support import collect_sorted_rows


def reference_spans(rows, window):
    """Return the byte ranges covered by previously seen windows for each distinct row."""
    seen, spans = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if data[pos : pos + window] in seen:
                covered[pos : pos + window] = b"\x01" * window
            seen.add(data[pos : pos + window])
        spans[doc_id, text] = [match.span() for match in re.finditer(b"\x01+", covered)]
    return spans


def assert_spans(spark, rows, window, **options):
    result_rows = with_repeated_spans(
        documents(spark, rows), window, **options
    ).collect()
    spans = {
        (row.doc_id, row.text): list(map(tuple, row[SPANS_COLUMN]))
        for row in result_rows
    }
    assert spans == reference_spans(rows, window)


@pytest.mark.parametrize("depth", [1, 8, 9, 25, 100])
def test_sorts_suffixes_with_long_common_prefixes(depth):
    rng = np.random.default_rng(depth)
    text = np.tile(rng.choice(np.array([0, 1, 128, 255], np.uint8), 130), 20)
    text[rng.integers(0, len(text), 30)] = 64
    text[:300] = 0
    suffix_count = len(text) - depth + 1
    bucket_sizes = np.array([1, 2000, 0, suffix_count - 2001])
    order, is_tied = sort_suffixes(text, np.arange(suffix_count), bucket_sizes, depth)
    buckets = np.repeat(np.arange(4), bucket_sizes)
    sort_keys = [(buckets[pos], text[pos : pos + depth].tobytes()) for pos in order]
    assert sorted(order) == list(range(suffix_count)) and sort_keys == sorted(sort_keys)
    assert is_tied.tolist() == [a == b for a, b in zip([None, *sort_keys], sort_keys)]


def test_passage_removal_matches_brute_force_reference(spark, tmp_path):
    rows = [
        (doc_id + 100, text)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    rows += [*edge_case_rows(), (50, "a" * 100), (51, "a" * 99), (52, "b" * 101)]
    rows += [(53, generate_prose(2, 4000)[9000:])]
    folder = write_folder(tmp_path, documents=documents(spark, rows, clashing=True))
    spans = reference_spans(rows, 100)
    expected = Counter()
    for doc_id, text in rows:
        deduplicated = bytearray(data := (text or "").encode())
        for start, stop in reversed(spans[doc_id, text]):
            del deduplicated[start:stop]
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected[
            doc_id,
            len(data),
            len(data) - len(deduplicated),
            len(spans[doc_id, text]),
            digest,
        ] += 1
    assert (
        Counter(collect_sorted_rows(queries.repeated_passages(spark, folder)))
        == expected
    )


@pytest.mark.parametrize("window", [1, 11])
def test_spans_match_reference_on_random_small_alphabet_texts(
    spark, as_if_large, window
):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(40)
    ]
    assert_spans(spark, rows, window)


def test_boilerplate_line_does_not_cause_bucket_skew(spark, monkeypatch):
    line = generate_prose(1, 9)
    passage = generate_prose(2, 30)
    max_bucket_sizes = []
    doc_ids = range(10, 310)
    rows = [
        (
            n,
            generate_prose(n, 20)
            + line
            + generate_prose(n + 999, 20)
            + passage * (n % 2),
        )
        for n in doc_ids
    ]

    def record_max_bucket_size(segments_df, window, original_fn=repeats._originals):
        max_bucket_sizes.append(
            segments_df.groupBy("anchor").count().agg(F.max("count")).first()[0]
        )
        return original_fn(segments_df, window)

    monkeypatch.setattr(repeats, "_originals", record_max_bucket_size)
    assert_spans(spark, rows, 100, bucket_suffixes=60)
    assert max_bucket_sizes[0] <= 60


def test_removal_preserves_valid_utf8_and_drops_fully_duplicated_documents(spark):
    shared = generate_prose(1)
    rows = [(1, f"é{shared}é"), (2, f"<ĩ{shared}è>"), (3, shared), (4, None), (5, "")]
    docs_df = documents(spark, rows, clashing=True)
    deduplicated_df = drop_repeated_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (2, "<>"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    folder = write_folder(tmp_path, documents=documents(spark, []))
    assert queries.repeated_passages(spark, folder).isEmpty()
