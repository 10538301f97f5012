"""Test graphs that have small results but too many paths or node pairs to enumerate."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from kerbflow.jobs.graphs.catalogue import (
    category_subtree_rollup,
    hierarchy_cycles,
    hierarchy_summary,
)
from kerbflow.jobs.graphs.inference import closure_summary
from kerbflow.operators import graph
from kerbflow.sources.values import values_frame
from tests.support import records, collect_sorted_rows

SPOKES = 20_000


@pytest.fixture
def written(monkeypatch):
    """Record the row count of each snapshot written by the graph operators."""
    row_counts, original_snapshot = [], graph.snapshot

    def snapshot_spy(df):
        snapshot_df = original_snapshot(df)
        row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in snapshot_df.inputFiles())
        )
        return snapshot_df

    monkeypatch.setattr(graph, "snapshot", snapshot_spy)
    return row_counts


@pytest.fixture
def answers(spark, inputs):
    """Return a runner that collects job results for a graph loaded as both hierarchy and triples."""

    def run_jobs(edges, *jobs):
        folder = inputs(
            category_hier=records("parent_id child_id", *edges),
            material_triple=records("s o", *edges, p="isA"),
        )
        with ThreadPoolExecutor() as pool:
            return list(
                pool.map(lambda job: collect_sorted_rows(job(spark, folder)), jobs)
            )

    return run_jobs


def test_chain_of_forty_diamonds(answers, written):
    edges = [(None, "0")]
    for level in range(40):
        edges += [(f"{level}", f"{level}{side}") for side in "ab"]
        edges += [(f"{level}{side}", f"{level + 1}") for side in "ab"]
    (summary,) = answers(edges, hierarchy_summary)
    assert summary == [
        (f"Total hierarchy rows: {2**42 - 3}", "Max depth: 80", "Root nodes: 1")
    ]
    assert max(written) <= 3 * len(edges)


def test_hub_with_high_fan_in_and_fan_out(answers, written):
    edges = []
    for n in range(SPOKES):
        edges += [(None, f"r{n}"), (f"r{n}", "hub"), ("hub", f"l{n}")]
    jobs = hierarchy_summary, hierarchy_cycles, category_subtree_rollup
    summary, cycles, rollup, closure = answers(edges, *jobs, closure_summary)
    assert (
        summary[0][0] == f"Total hierarchy rows: {SPOKES**2 + 2 * SPOKES}"
        and cycles == []
    )
    assert closure[0][1:] == (SPOKES + 1, SPOKES + 1, 2, SPOKES**2 + 2 * SPOKES)
    subtree_sizes = {(node[0], size) for node, size, *_ in rollup}
    assert subtree_sizes == {("r", SPOKES + 2), ("h", SPOKES + 1), ("l", 1)}
    assert max(written) <= 2 * len(edges)


def test_long_chain_unreachable_from_roots(answers, written):
    edges = [
        (None, "root"),
        ("root", "root"),
        *((f"{n}", f"{n + 1}") for n in range(1000)),
    ]
    cycles, rollup = answers(edges, hierarchy_cycles, category_subtree_rollup)
    assert cycles == [("root", "root", 1, 1)] and rollup == [("root", 1, 0, 0)]
    assert max(written) <= len(edges) and len(written) < 50


def test_hub_between_many_short_cycles_and_separate_long_cycle(answers, written):
    edges = [(f"ring{n:02}", f"ring{(n + 1) % 60:02}") for n in range(60)]
    for n in range(500):
        edges += [
            (f"a{n}", f"b{n}"),
            (f"b{n}", f"a{n}"),
            (f"a{n}", "hub")[:: 1 if n % 2 else -1],
        ]
    (cycles,) = answers(edges, hierarchy_cycles)
    two_node_cycles = [
        (f"{side}{n}", f"a{n}", 2, 2) for side in "ab" for n in range(500)
    ]
    assert cycles == sorted(
        [*two_node_cycles, *((f"ring{n:02}", "ring00", 60, 60) for n in range(60))]
    )
    assert max(written) <= 2 * len(edges) and len(written) < 50


def test_random_graphs_match_brute_force_path_enumeration(spark):
    rng = random.Random(3)
    edges = [
        (10 * n + rng.randrange(7), 10 * n + rng.randrange(7)) for n in [*range(30)] * 9
    ]
    edges += [(None, 10 * n + rng.randrange(7)) for n in [*range(30)] * 2]

    def enumerate_paths(path):
        successors = (dst for src, dst in edges if src == path[-1] and dst not in path)
        return [
            path,
            *(
                extended
                for dst in successors
                for extended in enumerate_paths([*path, dst])
            ),
        ]

    def find_reachable(node):
        return {path[-1] for path in enumerate_paths([node])}

    edges_df = values_frame(spark, edges, "src int, dst int")
    values_df = values_frame(spark, ((n, n) for n in range(300)), "node int, value int")
    with ThreadPoolExecutor() as pool:
        counts_future = pool.submit(graph.rooted_path_counts, edges_df)
        cycles_future = pool.submit(graph.cycle_edges, edges_df)
        totals_future = pool.submit(graph.descendant_totals, edges_df, values_df)
    lengths = [len(path) - 2 for path in enumerate_paths([None])[1:]]
    assert collect_sorted_rows(counts_future.result()) == [
        (n, lengths.count(n)) for n in sorted(set(lengths))
    ]
    expected_cycle_edges = {
        (src, dst) for src, dst in edges if src in find_reachable(dst)
    }
    assert collect_sorted_rows(cycles_future.result(), "src", "dst") == sorted(
        expected_cycle_edges
    )
    reachable = sorted(find_reachable(None) - {None})
    assert collect_sorted_rows(totals_future.result()) == [
        (n, len(find_reachable(n)), sum(find_reachable(n))) for n in reachable
    ]
