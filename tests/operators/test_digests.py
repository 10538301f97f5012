from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from kerbflow.errors import (
    ConfigurationError,
    ConstraintViolationError,
    SchemaMismatchError,
)
from kerbflow.jobs.federation.replicas import replica_range_check
from kerbflow.operators.digests import RANGE_WIDTHS, compare_ranges
from kerbflow.sources.values import values_frame
from tests.awkward import generate_edge_case_tables
from tests.support import NOON, collect_sorted_rows, sample_folder


def reference_ranges(folder):
    """Yield the expected results for each range width by comparing rows instead of digests."""
    ledgers = [
        pq.read_table(f"{folder}/{side}_ledger.parquet") for side in ("local", "remote")
    ]
    rows = [
        (side, row) for side, table in enumerate(ledgers) for row in table.to_pylist()
    ]
    for width in RANGE_WIDTHS:
        ranges = defaultdict(lambda: ({}, {}))
        for side, row in rows:
            ranges[row["txn_id"] // width * width][side][row["txn_id"]] = row
        yield from (
            (width, start, len(a), len(b), a == b) for start, (a, b) in ranges.items()
        )
        mismatched_starts = {
            start for start, (local, remote) in ranges.items() if local != remote
        }
        rows = [
            (side, row)
            for side, row in rows
            if row["txn_id"] // width * width in mismatched_starts
        ]


def assert_matches_reference(spark, folder):
    result_df = replica_range_check(spark, folder).drop("local_digest", "remote_digest")
    assert collect_sorted_rows(result_df) == sorted(reference_ranges(folder))


def test_sample_ledgers_match_reference(spark):
    assert_matches_reference(spark, sample_folder("sf0.01"))


def test_edge_case_ledgers_with_extreme_ids_match_reference(spark, inputs, as_if_large):
    tables = {
        name: rows
        for name, rows in generate_edge_case_tables(2).items()
        if name.endswith("_ledger")
    }
    tables["local_ledger"] += [{"txn_id": key} for key in (-(2**63), 2**63 - 1, 70_000)]
    tables["remote_ledger"] += [{"txn_id": 70_000}]
    assert_matches_reference(spark, inputs(**tables))
    assert_matches_reference(spark, inputs())


def test_locates_minimal_differences_between_stored_replicas(spark, warehouse):
    common_rows = [(key, "a", "b", 1, NOON) for key in range(0, 200_000, 1000)]
    mismatched_pairs = [
        ((1, "a", "b", 5, NOON), (1, "a", "b", 6, NOON)),
        ((2, "a", "b", 6, NOON), (2, "a", "b", 5, NOON)),
        ((3, None, "b", 1, NOON), (3, "b", None, 1, NOON)),
        ((4, "ab", "", 1, NOON), (4, "a", "b", 1, NOON)),
        ((5, "", "b", 0, NOON), (5, None, "b", 0, NOON)),
        ((6, "a", "b", 1, NOON), (6, "a", "b", 1, NOON + timedelta(microseconds=1))),
    ]
    schema = "id int, one string, two string, weight int, seen timestamp_ntz"
    local_df, remote_df = (
        values_frame(spark, [*rows, *common_rows], schema)
        for rows in zip(*mismatched_pairs)
    )
    warehouse.replace_all(
        {"a": local_df, "b": remote_df.select(remote_df.columns[::-1]).repartition(3)}
    )
    result_df = replica_range_check(
        spark, warehouse.folder, local="a", remote="b", key="id"
    )
    mismatched_df = result_df.filter("range_width = 1 AND NOT is_equal")
    assert collect_sorted_rows(mismatched_df, "range_start") == list(zip(range(1, 7)))
    assert result_df.count() == 4 + 16 + 5 + 1 + 7


def test_rejects_schema_mismatch_invalid_widths_and_null_keys(spark):
    ids_df = spark.range(3)
    with pytest.raises(SchemaMismatchError, match="differ in their columns"):
        compare_ranges(ids_df, ids_df.selectExpr("id", "1 AS more"), "id")
    with pytest.raises(ConfigurationError, match="proper divisor"):
        compare_ranges(ids_df, ids_df, "id", widths=(10, 3))
    with pytest.raises(ConstraintViolationError, match="rows that have no id"):
        compare_ranges(ids_df, ids_df.selectExpr("nullif(id, 1) AS id"), "id")
