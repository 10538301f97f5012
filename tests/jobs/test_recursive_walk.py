import pytest

from kerbflow import cli
from kerbflow.errors import ConfigurationError
from kerbflow.jobs.graphs.recursive import catalogue_walk
from kerbflow.sources.values import values_frame
from tests.support import configured, records, collect_sorted_rows

EDGES = [
    (None, "a"),
    ("a", "b"),
    ("a", "b"),
    ("a", "c"),
    ("b", "d"),
    ("c", "d"),
    ("d", "a"),
]


def test_walk_command_terminates_on_cycles_and_treats_names_as_literals(
    inputs, warehouse
):
    input_args = [
        "--input",
        inputs(category_hier=records("parent_id child_id", *EDGES)),
    ]
    assert (
        cli.main(
            ["walk", "b", "b", "it's {odd}", *input_args, "--output", warehouse.folder]
        )
        == 0
    )
    paths = collect_sorted_rows(warehouse.table("catalogue_walk").read(), "path")
    assert ["".join(path) for (path,) in paths] == [
        "b",
        "bd",
        "bda",
        "bdac",
        "it's {odd}",
    ]


def test_walk_enforces_max_depth_and_ignores_recursion_row_limit(spark):
    edges_df = values_frame(spark, EDGES, "parent_id string, child_id string")
    start_df = values_frame(spark, [("d",), (None,)], "name string")
    with configured(spark, {"spark.sql.cteRecursionRowLimit": "2"}):
        paths = collect_sorted_rows(
            catalogue_walk(edges_df, start_df, upward=True, max_depth=2), "path"
        )
    assert ["".join(path) for (path,) in paths] == ["d", "db", "dba", "dc", "dca"]
    with pytest.raises(ConfigurationError, match="longer than 1"):
        catalogue_walk(edges_df, start_df, upward=True, max_depth=1)


def test_walk_does_not_broadcast_edges_or_paths(spark):
    edges_df = values_frame(spark, EDGES, "parent_id string, child_id string")
    start_df = values_frame(spark, [("d",)], "name string")
    with configured(spark, {"spark.sql.maxBroadcastTableSize": "1b"}):
        paths = collect_sorted_rows(
            catalogue_walk(edges_df, start_df, upward=True), "path"
        )
    assert ["".join(path) for (path,) in paths] == ["d", "db", "dba", "dc", "dca"]
