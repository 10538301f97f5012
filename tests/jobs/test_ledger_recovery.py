"""Test ledger recovery using synthetic deposits."""

import pytest

from kerbflow.jobs.federation.recovery import ledger_in_doubt, ledger_recovery
from tests.support import records, collect_sorted_rows

LOCAL = [(1, None, None), (2, None, None), (3, "", 5), (4, "a", 0)]
REMOTE = [(1, None, None), (3, None, 5), (4, "a", None), (5, "b", -7)]


@pytest.fixture
def folder(inputs):
    columns = "txn_id description amount"
    return inputs(
        local_ledger=records(columns, *LOCAL), remote_ledger=records(columns, *REMOTE)
    )


def read_ledgers(warehouse):
    return [
        collect_sorted_rows(warehouse.table(f"{side}_ledger").read())
        for side in ("local", "remote")
    ]


def test_ledger_comparison_is_null_safe(spark, folder):
    assert collect_sorted_rows(ledger_in_doubt(spark, folder)) == [
        (2, "local_only", None, None, None, None),
        (3, "different", "", 5, None, 5),
        (4, "different", "a", 0, "a", None),
        (5, "remote_only", None, None, "b", -7),
    ]


def test_interrupted_rollback_resolves_in_doubt_transactions_on_retry(
    spark, folder, warehouse, stopped_at
):
    with stopped_at("remote_ledger"):
        ledger_recovery(spark, folder, warehouse.folder)
    ledger_recovery(spark, folder, warehouse.folder)
    assert read_ledgers(warehouse) == [LOCAL[:1]] * 2
    quarantined_df = (
        warehouse.table("ledger_quarantine").read().filter("ledger = 'remote'")
    )
    assert collect_sorted_rows(quarantined_df.drop("ledger", "outcome")) == REMOTE[1:]
    rerun_df = ledger_recovery(spark, warehouse.folder).filter("deposits > 0")
    assert collect_sorted_rows(rerun_df) == [
        ("local", "kept", 1, 0),
        ("remote", "kept", 1, 0),
    ]


def test_forced_commit_copies_deposits_missing_from_one_ledger(
    spark, folder, warehouse
):
    summary_df = ledger_recovery(spark, folder, warehouse.folder, force_commit=True)
    assert read_ledgers(warehouse) == [[*LOCAL[:2], REMOTE[-1]]] * 2
    assert ("remote", "committed", 1, -7) in collect_sorted_rows(summary_df)
