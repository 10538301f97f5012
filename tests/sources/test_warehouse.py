from pathlib import Path

import pytest
from pyspark.sql.functions import col

from kerbflow.errors import MissingTableError, SchemaMismatchError
from kerbflow.sources.journal import DecisionJournal, filter_new_rows
from kerbflow.sources.values import values_frame
from kerbflow.sources.warehouse import Table, Warehouse
from tests.support import get_physical_plan, collect_sorted_rows


def test_read_returns_latest_replace_plus_later_appends(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(100))
    table.replace(table.read().filter("id < 2"))
    table.append(spark.range(5, 6))
    reopened = Warehouse(spark, warehouse.folder)
    assert collect_sorted_rows(reopened.table("numbers").read()) == [(0,), (1,), (5,)]
    assert reopened.table_names() == ["numbers"]


def test_append_is_idempotent_per_label_and_rejects_invalid_labels(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2), "first")
    assert table.append(spark.range(50), "first").count() == table.read().count() == 2
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_read_ignores_uncommitted_write(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    table.replace(spark.range(9), "cut_short")
    next(Path(table.path).glob("*cut_short*/_SUCCESS")).unlink()
    assert table.read().count() == 2
    assert (
        table.replace(spark.range(7), "cut_short").count() == table.read().count() == 7
    )


def test_append_rejects_column_type_mismatch(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2))
    with pytest.raises(SchemaMismatchError, match="string"):
        table.append(spark.sql("SELECT 'two' AS id"))
    assert table.read().count() == 2


def test_append_rejects_missing_column(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2).selectExpr("id", "id AS twin"))
    with pytest.raises(SchemaMismatchError, match="twin"):
        table.append(spark.range(2))
    assert table.read().count() == 2


def test_read_raises_on_missing_table(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.table("nothing").read()


def test_last_row_skips_empty_appends(spark, warehouse):
    table = warehouse.table("numbers")
    assert table.last_row(col("id")) is None
    table.append(spark.range(4))
    table.append(spark.range(0))
    assert table.last_row(col("id")).id == 3


def test_glob_characters_in_path_are_treated_literally(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "run [1] {a}")).table("numbers")
    table.append(spark.range(3))
    assert table.read().count() == 3


def test_journal_recovers_outputs_after_interrupted_run(spark, warehouse, stopped_at):
    outputs = {
        "even": lambda df: df.filter("id % 2 = 0"),
        "odd": lambda df: df.filter("id % 2 = 1"),
    }
    with stopped_at("odd"):
        DecisionJournal(warehouse, "decided", outputs).record(spark.range(4))
    journal = DecisionJournal(warehouse, "decided", outputs)
    journal.record(filter_new_rows(journal.table, spark.range(2, 6), "id"))
    assert collect_sorted_rows(warehouse.table("even").read()) == [(0,), (2,), (4,)]
    assert collect_sorted_rows(warehouse.table("odd").read()) == [(1,), (3,), (5,)]


def test_journal_writes_revision_without_shuffle(spark, warehouse, monkeypatch):
    def create_decisions_df(*rows):
        return values_frame(spark, rows, "id bigint, outcome string")

    def write_spy(table, df, *args):
        shuffle_counts[table.path.rpartition("/")[2]] = get_physical_plan(df).count(
            "hashpartitioning(id"
        )
        return original_write(table, df, *args)

    journal = DecisionJournal(warehouse, "decided", {})
    shuffle_counts = {}
    original_write = Table._write
    journal.record(create_decisions_df((1, "yes"), (2, "yes"), (2, "yes"), (3, None)))
    monkeypatch.setattr(Table, "_write", write_spy)
    updated_rows = [(1, "yes"), (2, "no"), (2, "no"), (3, None), (4, None)]
    journal.record(create_decisions_df(*updated_rows), journal.table.read())
    assert collect_sorted_rows(journal.table.read()) == updated_rows
    revision_rows = collect_sorted_rows(journal.revisions.read(), "id", "withdrawn")
    assert revision_rows == [(2, False), (2, False), (2, True), (2, True), (4, False)]
    assert shuffle_counts == {"decided_revision": 0, "decided": 0}
