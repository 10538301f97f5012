import pytest

from kerbflow.operators.joins import expand, lookup, pair_join, with_match_flag
from kerbflow.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    split_by_hot_keys,
)
from tests.support import (
    configured,
    largest_partition_share,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def rows(spark):
    """Return skewed rows: half have key 7, a sixth a null key, and some no match in ``table``."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 = 0 THEN NULL ELSE id END"
    return spark.range(600).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def table(spark):
    return spark.range(400).selectExpr("int(id) AS key", "id * 10 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(as_if_large, rows, table, how):
    assert collect_sorted_rows(lookup(rows, table, "key", how)) == collect_sorted_rows(
        rows.join(table, "key", how)
    )


def test_small_table_is_broadcast_and_large_one_is_not(spark, rows, table):
    assert "SortMergeJoin" not in get_physical_plan(lookup(rows, table, "key"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_physical_plan(lookup(rows, table, "key"))


@pytest.mark.parametrize("join", [lookup, expand])
@pytest.mark.parametrize(
    "wide", ["repeat('x', 5000)", "array(binary(repeat('x', 5000)))"]
)
def test_small_file_of_large_values_is_not_broadcast(
    spark, rows, table, tmp_path, join, wide
):
    table.selectExpr("*", f"{wide} AS `a.name`").write.parquet(
        path := str(tmp_path / "table")
    )
    stored_df = spark.read.parquet(path)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100000"}):
        joined_df = join(rows, stored_df, "key")
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert "Broadcast" in get_physical_plan(
            join(rows, stored_df.filter("key < 10"), "key")
        )
        assert collect_sorted_rows(
            joined_df, "key", "id", "value"
        ) == collect_sorted_rows(rows.join(table, "key"))


def test_hot_key_is_spread_across_partitions(as_if_large, rows, table):
    assert largest_partition_share(lookup(rows, table, "key", "left")) < 0.4


def test_hot_struct_key_may_be_nullable_on_one_side_only(spark, as_if_large, rows):
    non_nullable_df = spark.range(100).selectExpr("id", "struct(7L AS number) AS key")
    nullable_df = rows.selectExpr("struct(key AS number) AS key").distinct()
    assert lookup(non_nullable_df, nullable_df, "key").count() == 100


def test_match_flag_is_never_null(rows, table):
    flagged_df = with_match_flag(
        rows.filter("id IN (1, 3, 401)"), table, "key", "known"
    )
    assert collect_sorted_rows(flagged_df, "id", "known") == [
        (1, True),
        (3, False),
        (401, False),
    ]


@pytest.mark.parametrize("join", [pair_join, expand])
def test_many_to_many_join_is_complete_and_balanced(as_if_large, rows, join):
    left_df = rows.filter("id < 200")
    right_df = rows.filter("id > 99").withColumnRenamed("id", "other")
    joined_df = join(left_df, right_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert largest_partition_share(joined_df) < 0.45


def test_estimates_hot_key_counts_and_splits_rows_by_hot_keys(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    with configured(spark, {HOT_KEY_ROWS_SETTING: "10000"}):
        hot_keys = find_hot_keys(df, ["key"])
    assert list(hot_keys.values()) == [pytest.approx(30_000, rel=0.15)]
    assert [
        split_df.count() for split_df in split_by_hot_keys(df, ["key"], hot_keys)
    ] == [30_000, 60_000]


def test_hot_key_count_is_capped_at_partition_count(spark, as_if_large):
    assert (
        len(find_hot_keys(spark.range(1000).selectExpr("id % 50 AS key"), ["key"])) == 4
    )


def test_keys_with_small_partition_share_are_not_hot(spark, as_if_large):
    assert (
        find_hot_keys(spark.range(10_000).selectExpr("id % 500 AS key"), ["key"]) == {}
    )
