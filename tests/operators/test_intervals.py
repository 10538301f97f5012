import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql.functions import lit

from kerbflow.jobs.graphs.teams import team_interval_index, compute_team_totals
from kerbflow.operators.intervals import interval_totals, tree_intervals
from kerbflow.sources.scratch import IterationSnapshots
from kerbflow.sources.values import values_frame
from tests.support import records, collect_sorted_rows


def depth_first(parents):
    children = defaultdict(list)
    preorder = []
    intervals = []
    for node, parent in sorted(parents.items()):
        children[parent].append(node)

    def visit(node, root, depth):
        preorder.append(node)
        first = len(preorder)
        for child in children[node]:
            visit(child, root, depth + 1)
        intervals.append((node, root, depth, first, len(preorder)))

    for root in children[None]:
        visit(root, root, 0)
    return sorted(intervals)


def test_intervals_match_dfs_with_skew_cycles_and_missing_parents(spark, as_if_large):
    rng = random.Random(2)
    nodes = rng.sample(range(-200, 200), 120)
    parents = dict.fromkeys(nodes[:4])
    for position, node in enumerate(nodes[4:], start=4):
        parents[node] = rng.choice(
            [nodes[0], nodes[position - 1], rng.choice(nodes[:position])]
        )
    parents |= {500: 500, 501: 502, 502: 501, 503: 502, 504: 999, 505: 504, 506: None}
    edges_df = values_frame(spark, parents.items(), "dst bigint, src bigint")
    assert collect_sorted_rows(tree_intervals(edges_df)) == depth_first(parents)


def test_deep_chain_uses_linear_space(spark, monkeypatch):
    size = 100_000
    rows_per_pass = []
    original_keep = IterationSnapshots.keep

    def spy_on_keep(self, df):
        snapshot_df = original_keep(self, df)
        rows_per_pass.append(snapshot_df.count())
        return snapshot_df

    monkeypatch.setattr(IterationSnapshots, "keep", spy_on_keep)
    intervals_df = tree_intervals(
        spark.range(size).selectExpr("nullif(id, 0) - 1 AS src", "id AS dst")
    )
    assert (
        intervals_df.filter(
            f"depth = node AND first = node + 1 AND last = {size}"
        ).count()
        == size
    )
    assert len(rows_per_pass) <= 19 and max(rows_per_pass) == 2 * size
    totals_df = interval_totals(
        intervals_df, intervals_df.select("node", lit(2).alias("twice"))
    )
    assert (
        totals_df.filter(f"nodes = {size} - node AND twice = 2 * nodes").count() == size
    )


def test_team_totals_aggregate_arbitrary_metrics_using_stored_index(
    spark, inputs, warehouse
):
    collectors = records(
        "collector_id parent_id", (1, None), (2, 1), (3, 2), (4, 1), (5, 5)
    )
    index_df = team_interval_index(
        spark, inputs(collector=collectors), warehouse.folder
    )
    large_pay = Decimal("100000000000000000000.0001")
    metrics = [
        (3, 1, large_pay, 1e12),
        (3, None, large_pay, None),
        (4, 5, None, 0.25),
        (5, 9, None, 9.0),
    ]
    schema = "collector_id bigint, trips int, pay decimal(29,4), fuel double"
    assert collect_sorted_rows(
        compute_team_totals(index_df, values_frame(spark, metrics, schema))
    ) == [
        (1, 4, 6, 2 * large_pay, Decimal("1000000000000.25")),
        (2, 2, 1, 2 * large_pay, 10**12),
        (3, 1, 1, 2 * large_pay, 10**12),
        (4, 1, 5, 0, Decimal("0.25")),
    ]
