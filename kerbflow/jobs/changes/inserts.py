"""Jobs that append rows to warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow.jobs.views import get_inserted_disposals
from kerbflow.operators.changes import prepare_inserts, drop_conflicting_rows
from kerbflow.operators.ordering import with_row_number
from kerbflow.schemas import get_column_names
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, get_or_seed_table, read_table
from kerbflow.sources.warehouse import Table, Warehouse


def insert_into(table: Table, df: DataFrame, label: str | None = None) -> DataFrame:
    """Cast rows to the table schema, fill missing columns with defaults and append them."""
    return table.append(prepare_inserts(df, table.read().schema), label)


def collection_insert_ignore(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Insert the requested collections, skipping existing ids so that retries are idempotent.

    If an id has multiple requests, the earliest is kept. Returns the rows appended by this run.
    """
    inserts = read_table(spark, data_dir, "collection_change").filter("op = 'INSERT'")
    table = get_or_seed_table(
        Warehouse(spark, output_dir), data_dir, "waste_collection"
    )
    existing = table.read()
    candidates = inserts.select(*get_column_names("waste_collection"), "change_id")
    appended = snapshot(
        drop_conflicting_rows(existing, candidates, "collection_id", "change_id")
    )
    insert_into(table, appended.drop("change_id"))
    return appended


def disposal_insert_serial(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Insert logged disposals, assigning auto-increment ids in arrival order.

    Later runs skip log rows that are already loaded and continue from the maximum id.
    Returns the full table.
    """
    log = read_table(spark, data_dir, "disposal_log")
    table = Warehouse(spark, output_dir).table("numbered_disposal")
    new_disposals = get_inserted_disposals(log).drop("disposal_id")
    max_id = 0
    if last_row := table.last_row(col("new_disposal_id")):
        new_disposals = new_disposals.join(
            table.read().select("log_id"), "log_id", "left_anti"
        )
        max_id = last_row.new_disposal_id
    table.append(
        with_row_number(new_disposals, ["log_id"], "new_disposal_id", after=max_id)
    )
    return table.read()
