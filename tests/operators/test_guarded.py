"""Test that hot groups match a sequential replay while few rows are processed sequentially."""

import random

import pytest
from pyspark.sql.functions import col

from kerbflow.operators import guarded
from kerbflow.sources.values import values_frame
from tests.support import collect_sorted_rows

OPS = ("INSERT", "UPDATE", "DELETE")
COLUMNS = "shift int, id int, op string, item int, amount int, stored int, room int"


def replay_sequentially(requests, initial_amounts, capacity):
    """Yield each request's effect, the item's previous amount and the change in the group total."""
    amounts = dict(initial_amounts)
    for op, item, amount in requests:
        amount_before = amounts.get(item, 0)
        net_change = sum(amounts.values()) - sum(initial_amounts.values())
        effect = "applied"
        if op == "DELETE" and item in amounts:
            del amounts[item]
        elif op != ("UPDATE" if item in amounts else "INSERT"):
            effect = "ignored"
        elif amount is None or amount <= 0:
            effect = "invalid"
        elif capacity is not None and net_change + amount - amount_before > capacity:
            effect = "over_capacity"
        else:
            amounts[item] = amount
        yield effect, amount_before, amounts.get(item, 0) - amount_before


@pytest.fixture
def looped_rows(spark, as_if_large, monkeypatch):
    """Provide a function that checks groups against the sequential reference.

    It takes ``(requests, initial_amounts, capacity)`` tuples and returns the row count of each
    non-empty replay pass.
    """
    rows_per_pass = []
    original_replay = guarded._replay
    monkeypatch.setattr(
        guarded,
        "_replay",
        lambda df, *args: rows_per_pass.append(df.count())
        or original_replay(df, *args),
    )

    def check_groups(*groups):
        rows = [
            (shift, request_id, op, item, amount, initial_amounts.get(item), capacity)
            for shift, (requests, initial_amounts, capacity) in enumerate(groups)
            for request_id, (op, item, amount) in enumerate(requests)
        ]
        value_cols = map(col, ("amount", "stored", "room"))
        changes_df = values_frame(spark, rows, COLUMNS)
        result_df = guarded.apply_in_order(
            changes_df, ["shift"], "id", "item", *value_cols
        )
        assert collect_sorted_rows(
            result_df, "shift", "id", "effect", "amount_before", "gain"
        ) == [
            (shift, request_id, *outcome)
            for shift, group in enumerate(groups)
            for request_id, outcome in enumerate(replay_sequentially(*group))
        ]
        return list(filter(None, rows_per_pass))

    return check_groups


def mixed_requests(seed, count, items):
    rng = random.Random(seed)
    amounts = [None, *range(-2, 30)]
    ops = [*OPS, *OPS, "MERGE", None]
    return [
        (rng.choice(ops), rng.choice(items), rng.choice(amounts)) for _ in range(count)
    ]


def test_replay_size_is_bounded_and_slices_within_capacity_run_in_parallel(looped_rows):
    rows_per_pass = looped_rows(([("INSERT", n, 1) for n in range(400)], {}, 330))
    assert sum(rows_per_pass) <= 120
    assert max(rows_per_pass) <= 60


@pytest.mark.parametrize("length", [400, 2000])
def test_full_group_needs_one_replay_pass_regardless_of_length(looped_rows, length):
    initial_inserts = [("INSERT", n, 10) for n in range(12)]
    assert (
        len(
            looped_rows(
                (initial_inserts + mixed_requests(1, length, range(10, 90)), {}, 100)
            )
        )
        == 1
    )


def test_full_group_resumes_replay_when_capacity_is_freed(looped_rows):
    requests = [("INSERT", n, 10) for n in range(1200)]
    requests[700] = ("UPDATE", 3, 1)
    requests[701] = ("DELETE", 4, None)
    assert len(looped_rows((requests, {}, 105))) == 3


def test_over_capacity_group_is_drained_without_replay(looped_rows):
    initial_amounts = {n: 10 if n % 9 else -3 for n in range(150)}
    requests = [
        (op, n, 5)
        for n in initial_amounts
        for op in ("UPDATE", "DELETE", "DELETE", "INSERT")
    ]
    assert looped_rows((requests, initial_amounts, -1400)) == []


def test_hot_item_needs_no_sequential_replay(looped_rows):
    requests = mixed_requests(2, 500, [7])
    assert looped_rows((requests, {7: -4}, None), (requests, {7: 9}, -50)) == []


def test_groups_fluctuating_near_capacity_are_replayed_in_parallel(looped_rows):
    initial_amounts = {0: -6, 1: 0, 2: 25}
    groups = [
        (mixed_requests(capacity, 200, range(9)), initial_amounts, capacity)
        for capacity in (-20, 30, 700)
    ]
    rows_per_pass = looped_rows(*groups)
    assert 4 <= len(rows_per_pass) <= 7
    assert max(rows_per_pass) <= 60 * len(groups)
