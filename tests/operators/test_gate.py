import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from kerbflow.operators import gate
from kerbflow.sources.values import values_frame
from tests.support import configured, collect_sorted_rows


def admit_sequentially(groups):
    expected = []
    for key, (capacity, amounts) in enumerate(groups):
        used = 0
        for position, amount in enumerate(amounts):
            expected.append((key, position, used))
            if capacity is None or used + amount <= capacity:
                used += amount
    return expected


def admit_rows_with_spark(spark, rows):
    requests_df = values_frame(
        spark, rows, "key int, place int, amount int, room int"
    ).repartition(3)
    result_df = gate.admit_in_order(
        requests_df, ["key"], ["place"], col("amount"), col("room")
    )
    return collect_sorted_rows(result_df, "key", "place", "accepted_before")


def admit_groups_with_spark(spark, groups):
    rows = [
        (key, position, amount, capacity)
        for key, (capacity, amounts) in enumerate(groups)
        for position, amount in enumerate(amounts)
    ]
    return admit_rows_with_spark(spark, rows[::-1])


def test_rejected_request_uses_no_capacity_and_exact_fit_is_accepted(spark):
    used = [
        row[2] for row in admit_groups_with_spark(spark, [(100, [80, 30, 15, 5, 1])])
    ]
    assert used == [0, 80, 80, 95, 100]


def test_rows_without_key_or_positive_amount_use_no_capacity(spark):
    rows = [
        (None, 0, 5, 9),
        (None, 1, 5, 9),
        (1, 0, -5, 9),
        (1, 1, None, 9),
        (1, 2, 5, 9),
    ]
    assert [row[2] for row in admit_rows_with_spark(spark, rows)] == [0] * 5


def test_state_carries_across_arrow_batches(spark):
    groups = [(50, [9, 30, 20, 4, 7, 1]), (None, [3] * 7), (0, [1, 1])]
    with configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        assert admit_groups_with_spark(spark, groups) == admit_sequentially(groups)


@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(-5, 900),
            st.lists(st.integers(1, 90), min_size=8, max_size=60),
        ),
        min_size=2,
        max_size=6,
    )
)
def test_hot_groups_match_sequential_reference(spark, as_if_large, groups):
    assert admit_groups_with_spark(spark, groups) == admit_sequentially(groups)


@pytest.mark.parametrize("shape", ["falling", "teasing"])
def test_pass_count_is_logarithmic_for_adversarial_orderings(
    spark, as_if_large, monkeypatch, shape
):
    rng = random.Random(3)
    amounts = {
        "falling": sorted(
            (int(2 ** rng.uniform(0, 10)) for _ in range(400)), reverse=True
        ),
        # Every other request exceeds the remaining capacity by one, so accepts and rejects alternate.
        "teasing": [amount for used in range(1000) for amount in (1, 1000 - used)],
    }[shape]
    passes = []
    original_pass = gate._up_to_first_contested
    monkeypatch.setattr(
        gate,
        "_up_to_first_contested",
        lambda *args: passes.append(1) or original_pass(*args),
    )
    assert admit_groups_with_spark(spark, [(1000, amounts)]) == admit_sequentially(
        [(1000, amounts)]
    )
    assert 1 <= len(passes) <= (1000).bit_length() + 1
