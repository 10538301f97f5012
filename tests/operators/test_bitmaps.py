import random

from kerbflow.operators.bitmaps import member_bitmaps, member_counts, roll_up_bitmaps
from kerbflow.sources.values import values_frame
from tests.support import collect_sorted_rows


def reference_counts(edges, members):
    member_sets = {node: set() for edge in edges for node in edge}
    for node, member in members:
        member_sets.setdefault(node, set()).update({member} - {None})
    while pending_edges := [
        (src, dst) for src, dst in edges if not member_sets[dst] <= member_sets[src]
    ]:
        for parent, child in pending_edges:
            member_sets[parent] |= member_sets[child]
    return sorted(
        (node, len(node_members))
        for node, node_members in member_sets.items()
        if node_members
    )


def test_rollup_counts_are_exact_for_chains_diamonds_and_cycles(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(50)]
    edges += [(n, n + 1) for n in range(100, 130)]
    edges += [(200 + n, 200 + (n + 1) % 6) for n in range(6)]
    client_ids = [
        None,
        0,
        1,
        -1,
        32768,
        32769,
        -32768,
        2**63 - 1,
        -(2**63),
        *range(2, 30),
    ]
    members = [
        (rng.choice([*range(40), 130, 203]), rng.choice(client_ids)) for _ in range(150)
    ]
    bitmaps_df = member_bitmaps(
        values_frame(spark, members, "kind int, client bigint"), "kind", "client"
    )
    rollup_df = roll_up_bitmaps(
        bitmaps_df, values_frame(spark, edges, "src int, dst int")
    )
    assert collect_sorted_rows(member_counts(rollup_df, "clients")) == reference_counts(
        edges, members
    )


def test_row_count_scales_with_bitmaps_not_members(spark):
    bitmaps_df = member_bitmaps(
        spark.range(1, 100_001).selectExpr("3L AS kind", "id"), "kind", "id"
    )
    rollup_df = roll_up_bitmaps(
        bitmaps_df, spark.range(3).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert rollup_df.count() == 4 * 4
    assert collect_sorted_rows(member_counts(rollup_df, "clients")) == [
        (node, 100_000) for node in range(4)
    ]
