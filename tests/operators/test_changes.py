from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from kerbflow.errors import SchemaMismatchError
from kerbflow.operators import changes
from kerbflow.operators.constraints import (
    Check,
    not_null,
    one_of,
    quarantine,
    violation_counts,
)
from kerbflow.sources.values import values_frame
from tests.support import collect_sorted_rows


@pytest.fixture
def table(spark):
    rows = [(1, 10, "a"), (2, None, "it's"), (3, -3, None)]
    return values_frame(spark, rows, "k int, n int, s string")


def test_update_uses_original_values_and_skips_null_conditions(table):
    assignments = {"n": col("n") + 50, "s": col("n")}
    assert collect_sorted_rows(
        changes.update_where(table, col("n") > 0, assignments)
    ) == [
        (1, 60, "10", True),
        (2, None, "it's", False),
        (3, -3, None, False),
    ]


def test_update_from_a_lookup_can_set_null(spark, table):
    lookup_df = values_frame(spark, [(1, None), (9, 9)], "k int, n int")
    updated_df = changes.update_from(table, lookup_df, "k")
    assert collect_sorted_rows(updated_df, "k", "n") == [(1, None), (2, None), (3, -3)]


def test_delete_skips_null_conditions(table):
    result = changes.delete_where(table, col("n") < 0)
    assert collect_sorted_rows(result.remaining, "k") == [(1,), (2,)]
    assert collect_sorted_rows(result.deleted, "k") == [(3,)]


def test_insert_applies_defaults_and_rejects_unknown_columns(table):
    schema = changes.add_column(table, "fee", "decimal(10,2)", "2.5").schema
    inserts_df = changes.prepare_inserts(table.filter("k = 1").select("k"), schema)
    assert collect_sorted_rows(inserts_df) == [(1, None, None, Decimal("2.50"))]
    with pytest.raises(SchemaMismatchError, match="typo"):
        changes.prepare_inserts(table.withColumnRenamed("n", "typo"), schema)


def test_null_passes_check_constraint_and_all_violations_are_reported(table):
    checks = [
        Check("positive", "n > 0"),
        one_of("listed", "s", ["it's"]),
        not_null("s"),
    ]
    accepted_df, rejected_df = quarantine(table, checks)
    assert collect_sorted_rows(accepted_df, "k") == [(2,)]
    assert collect_sorted_rows(rejected_df, "k", "reasons") == [
        (1, ["listed"]),
        (3, ["positive", "s_required"]),
    ]
    assert collect_sorted_rows(violation_counts(table, checks[:1])) == [
        ("positive", "n > 0", 3, 1)
    ]
