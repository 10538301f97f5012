from itertools import accumulate

import pytest
from pyspark.sql.functions import col, when

from kerbflow.operators.ordering import (
    BLOCK_COLUMN,
    ordered_blocks,
    with_running_totals,
    with_previous_non_null,
    with_previous,
    with_row_number,
)
from tests.support import configured, get_physical_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def several_blocks(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def shuffled(spark):
    numbers_df = spark.range(-300, 700).repartition(3)
    return numbers_df.selectExpr("id * id * id AS place", "id % 7 AS step")


def test_blocks_follow_sort_order_and_are_balanced(shuffled):
    blocks = [
        block
        for _, block in collect_sorted_rows(
            ordered_blocks(shuffled, ["place"]), "place", BLOCK_COLUMN
        )
    ]
    assert blocks == sorted(blocks)
    assert max(map(blocks.count, set(blocks))) < 400


def test_running_totals_match_cumulative_sum_and_avoid_single_partition(shuffled):
    result_df = with_running_totals(shuffled, ["place"], {"total": col("step")})
    _, steps, totals = zip(*collect_sorted_rows(result_df, "place", "step", "total"))
    assert list(totals) == list(accumulate(steps))
    assert "SinglePartition" not in get_physical_plan(result_df)


def test_row_numbers_continue_from_offset_without_gaps(shuffled):
    numbered_rows = collect_sorted_rows(
        with_row_number(shuffled, ["place"], "serial", after=41), "place", "serial"
    )
    assert [row_number for _, row_number in numbered_rows] == list(range(42, 1042))


def test_previous_value_crosses_partition_boundaries(spark):
    df = spark.range(1, 10_000).selectExpr("id", "id * 2 AS value")
    expected = [(1, None)] + [(n, 2 * n - 2) for n in range(2, 10_000)]
    assert (
        collect_sorted_rows(with_previous(df, "id", "value", "before"), "id", "before")
        == expected
    )


def test_previous_non_null_value_propagates_across_all_null_blocks(spark):
    blocks_df = ordered_blocks(
        spark.range(900).selectExpr("id", "id % 3 AS key"), ["id"], 12
    )
    non_null_ids = (3, 4, 6, 700, 897)
    value_col = when(col("id").isin(*non_null_ids), col("id"))
    expected = [
        (n, max((m for m in non_null_ids if m < n and m % 3 == n % 3), default=None))
        for n in range(900)
    ]
    assert (
        collect_sorted_rows(
            with_previous_non_null(blocks_df, ["key"], "id", value_col, "last"),
            "id",
            "last",
        )
        == expected
    )
