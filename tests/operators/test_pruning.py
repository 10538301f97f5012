from datetime import timedelta

from pyspark.sql.functions import xxhash64

from kerbflow.operators.pruning import prune_by_key_ranges
from kerbflow.sources.incremental import IncrementalTable
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.values import values_frame
from tests.support import DAY, configured, get_physical_plan, collect_sorted_rows


def test_scattered_late_keys_are_pushed_down_as_narrow_ranges(spark, as_if_large):
    stored_df = snapshot(spark.range(200_000))
    recent_keys = range(199_000, 200_000)
    late_keys = range(7, 199_000, 1990)
    pruned_df = prune_by_key_ranges(
        stored_df,
        values_frame(spark, zip([*recent_keys, *late_keys, None]), "id bigint"),
        "id",
    )
    assert collect_sorted_rows(pruned_df) == sorted(zip([*recent_keys, *late_keys]))
    assert (
        "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id,7)"
        in get_physical_plan(pruned_df)
    )
    assert "GreaterThanOrEqual(id,1997),LessThanOrEqual(id,1997)" in get_physical_plan(
        pruned_df
    )


def rows_scanned(df):
    """Run the query and return the number of rows the file scan outputs before Spark's filter."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_batch_with_late_keys_scans_few_parquet_pages_of_state_table(
    spark, warehouse, as_if_large
):
    state = IncrementalTable(warehouse.table("state"), ["id"])
    with configured(spark, {"parquet.page.row.count.limit": "1000"}):
        state.open_with(spark.range(1_000_000).orderBy(xxhash64("id")))
    late_keys = range(7, 990_000, 25_000)
    batch_df = values_frame(
        spark, zip([*range(999_500, 1_000_000), *late_keys]), "id bigint"
    )
    assert rows_scanned(
        prune_by_key_ranges(state.table.read(), batch_df, "id")
    ) <= 1000 * (len(late_keys) + 2)


def test_pruning_retains_all_batch_keys_regardless_of_key_count(spark, as_if_large):
    days = [DAY + timedelta(days=n) for n in range(3000)]
    batch_days = [day for n, day in enumerate(days) if n % 7 in (0, 2)]
    stored_df, batch_df = (
        values_frame(spark, zip(dates), "day date") for dates in (days, batch_days)
    )
    assert (
        set(zip(batch_days))
        < set(collect_sorted_rows(prune_by_key_ranges(stored_df, batch_df, "day")))
        < set(zip(days))
    )
    assert prune_by_key_ranges(stored_df, batch_df.limit(0), "day").isEmpty()
