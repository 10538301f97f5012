import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from kerbflow.llm import components, queries
from kerbflow.llm.simhash import drop_near_duplicates, build_fingerprint_edges
from kerbflow.sources.values import values_frame
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_prose,
    sample_rows,
    write_folder,
)
from tests.support import configured, get_physical_plan, collect_sorted_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = (
        [words[pos : pos + 3] for pos in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        component_by_node.update(
            dict.fromkeys(
                merged := component_by_node[left] | component_by_node[right], merged
            )
        )
    return component_by_node


def pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_components_match_all_pairs_comparison(spark, as_if_large, tmp_path):
    rows = [
        (doc_id + 100, text)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    rows += [
        *edge_case_rows(),
        *((1000 + n, generate_prose(9, 900) + f" edit {n}") for n in range(30)),
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in fingerprints}
    clusters = reference_components(
        distinct_fingerprints, pairs_within_radius(distinct_fingerprints, 2)
    )
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                {k for k, f in fingerprints if f in clusters[fingerprint]} - {None},
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]
    folder = write_folder(tmp_path, documents=documents(spark, rows, clashing=True))
    assert max(map(len, clusters.values())) > 2
    assert Counter(
        collect_sorted_rows(queries.simhash_components(spark, folder))
    ) == Counter(expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_fingerprint_edges_preserve_connectivity_at_each_radius(spark, radius):
    rng = random.Random(radius)
    bits = [-(2**63), *(1 << n for n in range(7 + 3 * radius))]
    fingerprints = {sum(bit for bit in bits if rng.random() < 0.5) for _ in range(70)}
    df = values_frame(spark, zip(fingerprints), "fingerprint bigint")
    edges = collect_sorted_rows(build_fingerprint_edges(df, radius))
    expected = pairs_within_radius(fingerprints, radius)
    assert set(map(frozenset, edges)) <= set(map(frozenset, expected))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected
    )


def test_chain_and_star_graphs_converge_in_few_iterations(spark, monkeypatch):
    iterations = []
    original_check = components._are_stars
    monkeypatch.setattr(
        components,
        "_are_stars",
        lambda edges_df: iterations.append(1) or original_check(edges_df),
    )
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(5000, n) for n in range(100, 3000)]
        + [(7, 7)]
    )
    roots_df = components.find_component_roots(
        values_frame(spark, edges, "a bigint, b bigint")
    )
    expected = [(n, 0) for n in range(1, 61)] + [
        (n, 100) for n in (*range(101, 3000), 5000)
    ]
    assert collect_sorted_rows(roots_df) == expected and len(iterations) <= 8


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    docs_df = documents(spark, edge_case_rows(), clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        -5,
        0,
        3,
        4,
        5,
        7,
        8,
        8,
        9,
        2**62,
    ]


def test_texts_are_shuffled_only_once(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            drop_near_duplicates(documents(spark, [(1, "one"), (2, "two")]))
        )
    assert (
        "SortMergeJoin" in plan and "Exchange" not in plan.partition("SortMergeJoin")[0]
    )


def test_empty_input_returns_no_components(spark, tmp_path):
    folder = write_folder(tmp_path, documents=documents(spark, []))
    assert queries.simhash_components(spark, folder).isEmpty()
