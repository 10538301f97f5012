import pytest

from kerbflow.operators.key_sets import filter_by_keys, split_by_keys
from kerbflow.sources.values import values_frame
from tests.support import (
    LARGE_DATA_SETTINGS,
    configured,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
@pytest.mark.parametrize(
    "kind, listed, others",
    [
        (
            "bigint",
            [-(2**63), -64, -1, 63, 63, 64, 2**63 - 1],
            [None, -65, -63, 0, 0, 1, 127],
        ),
        ("string", ["", "a", "a"], [None, "A", "a "]),
    ],
)
def test_membership_is_exact(spark, settings, kind, listed, others):
    df = values_frame(spark, zip(listed + others), f"id {kind}")
    keys_df = values_frame(spark, zip([*listed, None]), f"id {kind}")
    with configured(spark, settings):
        splits = [
            collect_sorted_rows(split_df)
            for split_df in split_by_keys(df, keys_df, "id", reused=True)
        ]
    assert splits == [list(zip(listed)), list(zip(others))]


def test_filter_avoids_shuffle_when_key_list_exceeds_broadcast_threshold(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        filtered_df = filter_by_keys(
            spark.range(150_000), spark.range(0, 150_000, 3), "id"
        )
        assert "hashpartitioning" not in get_physical_plan(filtered_df)
        assert filtered_df.count() == 50_000
