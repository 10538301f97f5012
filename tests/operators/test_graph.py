from itertools import permutations

import pytest

from kerbflow.operators import graph
from kerbflow.sources.values import values_frame
from tests.support import largest_partition_share, collect_sorted_rows

DIAMOND = [(1, 2), (1, 3), (2, 4), (3, 4)]


@pytest.fixture
def edges(spark):
    return lambda pairs: values_frame(spark, pairs, "src int, dst int")


def test_paths_stop_at_cycles_and_count_duplicate_edges(edges):
    edge_list = [(None, 1), (1, 2), (1, 2), (2, 2), (2, 3), (3, 1), (8, 9)]
    assert collect_sorted_rows(graph.rooted_paths(edges(edge_list))) == [
        (1, 1, 0, [1], 1),
        (2, 1, 1, [1, 2], 2),
        (3, 1, 2, [1, 2, 3], 2),
    ]


@pytest.mark.parametrize("walk", [graph.tree_paths, graph.rooted_paths])
def test_pass_count_is_logarithmic_for_deep_chain(edges, monkeypatch, walk):
    passes, original_snapshot = [], graph.snapshot
    monkeypatch.setattr(
        graph, "snapshot", lambda df: passes.append(1) or original_snapshot(df)
    )
    chain_df = edges(
        [(None, 0), *((n, n + 1) for n in range(500)), (-1, -2), (-2, -1), (-2, -3)]
    )
    assert collect_sorted_rows(walk(chain_df), "node", "path") == [
        (n, list(range(n + 1))) for n in range(501)
    ]
    assert 1 <= len(passes) <= 11


def test_unreachable_dense_component_is_not_traversed(edges):
    clique = list(permutations(range(100, 130), 2))
    edges_df = edges([(None, 0), *((n, n + 1) for n in range(5)), *clique])
    assert graph.rooted_paths(edges_df).count() == 6


def test_reachability_does_not_cross_join_hub_neighbours(edges):
    spokes = range(1, 20_001)
    edges_df = edges([(None, 1), *((n, 0) for n in spokes), *((0, -n) for n in spokes)])
    assert graph.reachable_nodes(edges_df).count() == 2 + len(spokes)


def test_paths_are_counted_without_enumeration(edges):
    num_diamonds = 40
    diamond_chain = [
        (src + 3 * i, dst + 3 * i) for i in range(num_diamonds) for src, dst in DIAMOND
    ]
    assert max(collect_sorted_rows(graph.path_counts(edges(diamond_chain)))) == (
        2 * num_diamonds,
        2**num_diamonds,
    )


def test_closure_keeps_shortest_distance_and_has_self_pairs_only_on_cycles(edges):
    pairs = collect_sorted_rows(
        graph.transitive_closure(edges([(1, 2), (2, 3), (1, 3), (3, 2)]))
    )
    assert pairs == [(1, 2, 1), (1, 3, 1), (2, 2, 2), (2, 3, 1), (3, 2, 1), (3, 3, 2)]


def test_bounded_walks_follow_cycles_and_keep_alternative_paths(edges):
    assert graph.walks_within(edges([(1, 2), (2, 1)]), 5).count() == 10
    walks_df = graph.walks_within(edges(DIAMOND), 5).filter("steps = 2")
    assert collect_sorted_rows(walks_df, "path") == [([1, 2, 4],), ([1, 3, 4],)]


def test_duplicate_edges_are_spread_across_partitions(as_if_large, edges):
    walks_df = graph.walks_within(edges([(1, 2)] * 400 + [(2, 3)]), 2).filter(
        "steps = 2"
    )
    assert walks_df.count() == 400
    assert largest_partition_share(walks_df) < 0.5


def test_nodes_within_returns_distinct_results_for_start_nodes_only(edges):
    nearby_df = graph.nodes_within(
        edges([*DIAMOND, (4, 5)]), edges([(1, None), (1, None)]), 2
    )
    assert collect_sorted_rows(nearby_df) == [(1, 2), (1, 3), (1, 4)]


def test_closure_of_strongly_connected_graph_avoids_join_explosion(edges, monkeypatch):
    spokes = range(1, 201)
    join_row_counts = []
    original_meet = graph.meet

    def spy_on_meet(*args):
        join_row_counts.append(original_meet(*args).count())
        return original_meet(*args)

    monkeypatch.setattr(graph, "meet", spy_on_meet)
    star_df = edges([*((n, 0) for n in spokes), *((0, n) for n in spokes)])
    assert graph.transitive_closure(star_df).count() == 201**2
    assert sum(join_row_counts) < 3 * 201**2
