import math
import re

import numpy as np
import pytest

from kerbflow.llm import queries
from kerbflow.llm.impact_search import (
    ImpactIndex,
    build_inverted_index,
    find_top_k_candidates,
)
from kerbflow.llm.onebit_search import (
    OneBitIndex,
    encode_shard,
    estimate_inner_products,
    random_rotation,
)
from kerbflow.sources.values import values_frame
from tests.llm.support import assert_equals_sql, sample_rows, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows, sample_folder

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [math.inf]),
    (None, [1.0]),
]


def table(spark, rows):
    schema = "vec_id bigint, embedding array<double>"
    return with_conflicting_columns(values_frame(spark, rows, schema))


def vectors_with_duplicates():
    """Return vector rows: a third are identical, one has fewer dimensions and one a tiny norm."""
    vectors = np.random.default_rng(0).standard_normal((240, 12)).tolist()
    rows = [(vec_id, vectors[vec_id if vec_id % 3 else 0]) for vec_id in range(240)]
    return [*rows, (240, [2.0, -1.0]), (250, [1e-3 * x for x in vectors[1]])]


def brute_force(rows, query_stride, k, score_fn):
    results = []
    for query_id, query in (row for row in rows if row[0] % query_stride == 0):
        ranked = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, n + 1, vec_id, -neg_score)
            for n, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return sorted(results)


def cosine(left, right):
    return (
        math.fsum(a * b for a, b in zip(left, right))
        / math.hypot(*left)
        / math.hypot(*right)
    )


def integer_product(left, right):
    return sum(math.floor(1024 * a) * math.floor(1024 * b) for a, b in zip(left, right))


def test_one_bit_search_has_high_recall_and_exact_scores(spark):
    rows = sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force(rows, 50, 5, cosine)
    }
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, sample_folder("sf0.1"))
    )
    vectors = dict(rows)
    assert len(actual) == len(expected)
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.98 * len(expected)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[vec_id]), abs=1e-14
        )


def test_one_bit_search_merges_shards_and_skips_invalid_rows(spark):
    rows = [*vectors_with_duplicates(), (260, [3e200, 1e200])]
    vectors_df = table(
        spark, [*rows, *INVALID_VECTORS, rows[10], (300, [0.0, -0.0]), (310, [])]
    )
    index = OneBitIndex.build(vectors_df, block_components=600)
    result_df = index.search(
        vectors_df.filter("vec_id % 10 = 0"), 5, confidence=6, block_components=120
    )
    expected = brute_force([*rows[:-1], (260, [3.0, 1.0])], 10, 5, cosine)
    actual = collect_sorted_rows(result_df)
    shuffle_keys = set(
        re.findall(
            r"Arguments: \w+[pP]artition\w*\((\w+)", get_physical_plan(result_df)
        )
    )
    assert (
        index.shards.count > 3
        and "Join" not in get_physical_plan(result_df)
        and shuffle_keys == {"query_id"}
    )
    assert "Cartesian" not in get_physical_plan(result_df)
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )
    assert [row[2] for row in actual if row[0] == 30] == [0, 3, 6, 9, 12]


def test_error_bound_has_expected_coverage():
    rng = np.random.default_rng(1)
    vectors, query_vectors = rng.standard_normal((500, 48)) + 0.5, rng.standard_normal(
        (40, 48)
    )
    vectors, query_vectors = (
        m / np.linalg.norm(m, axis=1, keepdims=True) for m in (vectors, query_vectors)
    )
    shard = encode_shard(vectors, bits=128, seed=3)
    estimates, std_errors = estimate_inner_products(
        shard, query_vectors @ random_rotation(48, 128, 3)
    )
    errors = (
        estimates
        + (query_vectors @ shard["centre"])[:, None]
        - query_vectors @ vectors.T
    )
    assert shard["codes"].shape == (500, 16) and abs(errors.mean()) < 0.005
    assert 0.97 < np.mean(np.abs(errors) <= 2.5 * std_errors) < 1


def test_impact_search_matches_reference_sql(spark):
    folder = sample_folder("sf0.001")
    result_df = queries.top_inner_products(spark, folder)
    assert_equals_sql(result_df, queries.TOP_INNER_PRODUCTS_SQL, folder, "embeddings")


def test_impact_search_is_exact_across_shards_with_ties_and_edge_case_rows(spark):
    rows = [
        *vectors_with_duplicates(),
        (300, [0.0] * 12),
        (310, []),
        (320, [2e6, -1e6]),
    ]
    rows += [(330, [4e6, 0.0]), (331, [0.0, 0.0, 1e12])]
    vectors_df = table(spark, [*rows, *INVALID_VECTORS, rows[10]])
    index = ImpactIndex.build(vectors_df, block_components=600)
    result_df = index.search(
        vectors_df.filter("vec_id % 10 = 0"), 10, block_components=120
    )
    assert collect_sorted_rows(result_df) == brute_force(rows, 10, 10, integer_product)


def test_int64_overflow_raises_only_for_returned_scores(spark):
    rows = [(0, [1.0, 1.0]), (1, [1e307, -1e307]), (2, [-1.0, 0.0]), (3, [-1e30, 0.0])]
    index = ImpactIndex.build(table(spark, rows))
    queries_df = table(spark, rows[:1])
    assert collect_sorted_rows(index.search(queries_df, 2)) == [
        (0, 1, 1, 0),
        (0, 2, 2, -(1024**2)),
    ]
    with pytest.raises(Exception, match="the score of 0 with 3 overflows"):
        index.search(queries_df, 3).collect()


@pytest.mark.parametrize("levels", [1, 8, 64])
def test_candidate_pruning_retains_true_top_k(levels):
    vectors = np.floor(
        np.random.default_rng(2).standard_normal((3000, 32)) * 100
    ).astype(np.int64)
    shard = {"vectors": vectors, **build_inverted_index(vectors, levels)}
    for query in vectors[:20]:
        candidates = find_top_k_candidates(shard, query, np.ones(3000, bool), 10)
        scores = vectors @ query
        assert set(np.flatnonzero(scores >= np.sort(scores)[-10])) <= set(candidates)
        assert levels < 64 or len(candidates) < 200


@pytest.mark.parametrize("index", [OneBitIndex, ImpactIndex])
def test_search_handles_fewer_than_k_candidates_and_empty_input(spark, index):
    two_vectors_df = table(spark, [(1, [1.0]), (2, [-1.0])])
    empty_df = table(spark, [])
    assert collect_sorted_rows(
        index.build(two_vectors_df).search(two_vectors_df, 5), "query_id", "vec_id"
    ) == [(1, 2), (2, 1)]
    assert index.build(empty_df).search(empty_df, 5).isEmpty()
