import random
from collections import defaultdict

from kerbflow.jobs.graphs.upkeep import TransitiveClosureStore
from kerbflow.operators import closure
from kerbflow.sources.values import values_frame
from tests.support import collect_sorted_rows


def bfs_distances(edges):
    """Return shortest path lengths using a breadth-first search from every node."""
    adjacency, distances = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
    for src in list(adjacency):
        frontier, steps = adjacency[src], 1
        while frontier := {node for node in frontier if (src, node) not in distances}:
            distances |= {(src, node): steps for node in frontier}
            frontier, steps = {
                dst for node in frontier for dst in adjacency[node]
            }, steps + 1
    return distances


def expected_distance_changes(old_edges, new_edges):
    old = bfs_distances(old_edges)
    new = bfs_distances(new_edges)
    changed_pairs = sorted(pair for pair in old | new if old.get(pair) != new.get(pair))
    return [(*pair, old.get(pair), new.get(pair)) for pair in changed_pairs]


def facts(spark, edges):
    return values_frame(spark, edges, "s string, o string")


def test_incremental_refresh_matches_full_recompute_with_cycles_and_diamonds(
    spark, warehouse
):
    rng = random.Random(11)

    def generate_edges(max_per_graph):
        """Generate random edges for 40 small, disjoint graphs."""
        graph_ids = [
            graph_id
            for graph_id in range(40)
            for _ in range(rng.randint(0, max_per_graph))
        ]
        return {
            tuple(f"{graph_id}.{rng.randrange(9)}" for _ in range(2))
            for graph_id in graph_ids
        }

    edges, store = generate_edges(18), TransitiveClosureStore(warehouse)
    store.open_with(facts(spark, edges))
    for label in ("first", "second"):
        added = generate_edges(3)
        deleted = set(rng.sample(sorted(edges), len(edges) // 5)) | generate_edges(1)
        added_df = facts(spark, [*added, ("0.1", None)])
        changes_df = store.refresh(label, added_df, facts(spark, deleted))
        previous_edges, edges = edges, edges - deleted | added
        assert collect_sorted_rows(
            changes_df.drop("change_no")
        ) == expected_distance_changes(previous_edges, edges)
    assert collect_sorted_rows(store.facts()) == sorted(edges)
    assert collect_sorted_rows(store.pairs()) == sorted(
        (*pair, n) for pair, n in bfs_distances(edges).items()
    )


def test_edge_changes_at_end_of_long_chain_converge_in_few_iterations(
    spark, monkeypatch
):
    chain = {(n, n + 1) for n in range(120)} | {(118, 120)}
    pairs = ((*pair, steps) for pair, steps in bfs_distances(chain).items())
    added_df = values_frame(spark, [(120, 121)], "src int, dst int")
    deleted_df = values_frame(spark, [(118, 120)], "src int, dst int")
    calls, original_join_size = [], closure.join_size
    monkeypatch.setattr(
        closure, "join_size", lambda *args: calls.append(1) or original_join_size(*args)
    )
    closure_df = values_frame(spark, pairs, "src int, dst int, steps int")
    changes_df = closure.closure_changes(closure_df, added_df, deleted_df)
    assert collect_sorted_rows(changes_df) == expected_distance_changes(
        chain, chain - {(118, 120)} | {(120, 121)}
    )
    # One iteration for the seeds, one for each of the two changed edges, and one to detect convergence.
    assert len(calls) == 4


def test_interrupted_refresh_is_applied_exactly_once_on_retry(
    spark, warehouse, stopped_at
):
    cycle = [("a", "b"), ("b", "a")]
    store = TransitiveClosureStore(warehouse)
    store.open_with(facts(spark, [*cycle, ("b", "c"), ("x", "y")]))
    with stopped_at("inference_pair"):
        store.refresh("cut", deleted=facts(spark, [("b", "c")]))
    resumed_store = TransitiveClosureStore(warehouse)
    changes_df = resumed_store.refresh("cut", deleted=facts(spark, [("b", "c")]))
    assert collect_sorted_rows(changes_df) == [
        (1, "a", "c", 2, None),
        (1, "b", "c", 1, None),
    ]
    assert collect_sorted_rows(resumed_store.facts()) == [*cycle, ("x", "y")]
    assert warehouse.table("inference_pair").read_part("batch1").count() == 2
