"""Generate large synthetic tables for load tests. Output is deterministic for a given seed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_date,
    date_sub,
    lit,
    rint,
    when,
)

from kerbflow.errors import verify
from kerbflow.functions.draws import uniform
from kerbflow.functions.measures import AMOUNT, from_hundredths, mean, or_zero, total
from kerbflow.operators.frames import row_counts, tagged_union
from kerbflow.rules import PERIOD_END
from kerbflow.sources.tables import Folders, read_table
from kerbflow.sources.warehouse import Warehouse

MINIMUM_TRANSACTIONS = 1_000_000
_ROWS_PER_TASK = 5_000_000


def generate_transactions(
    spark: SparkSession, num_rows: int, seed: int, as_of: date | None = None
) -> DataFrame:
    """Generate random transactions with ids from 1, in the year up to ``as_of`` (default today)."""

    def random_up_to(upper_bound: int, salt: str) -> Column:
        return uniform("id", seed, salt) * upper_bound

    return _generate_series(spark, num_rows).select(
        col("id").alias("transaction_id"),
        rint(random_up_to(1000, "client")).cast("bigint").alias("client_id"),
        _to_amount(random_up_to(1000, "amount")).alias("amount"),
        _days_before(as_of, rint(random_up_to(365, "date"))).alias("transaction_date"),
        when(random_up_to(2, "status") < 1, "Completed")
        .otherwise("Pending")
        .alias("status"),
    )


def generate_collections(
    spark: SparkSession, num_rows: int, seed: int, as_of: date | None = None
) -> DataFrame:
    """Generate random-weight collections, cycling through collectors, clients, types and dates."""
    row_id = col("id")
    return _generate_series(spark, num_rows).select(
        (10_000 + row_id).alias("collection_id"),
        (1 + row_id % 5).alias("collector_id"),
        (101 + row_id % 6).alias("client_id"),
        (201 + row_id % 7).alias("type_id"),
        _days_before(as_of, row_id % 365).alias("date_collected"),
        _to_amount(uniform("id", seed, "weight") * 500).alias("weight"),
    )


def bulk_transaction_load(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    rows: int | None = None,
    seed: int = 0,
    as_of: date | None = PERIOD_END,
) -> DataFrame:
    """Write a table of random transactions and summarise it by status.

    ``rows`` defaults to the number of collections or one million, whichever is greater.
    """
    if rows is None:
        rows = max(
            MINIMUM_TRANSACTIONS,
            read_table(spark, data_dir, "waste_collection").count(),
        )
    return load_transactions(Warehouse(spark, output_dir), rows, seed, as_of)


def load_transactions(
    warehouse: Warehouse, num_rows: int, seed: int, as_of: date | None = None
) -> DataFrame:
    """Write random transactions up to ``as_of`` (default today) and summarise the stored table."""
    return (
        warehouse.table("transactions")
        .replace(generate_transactions(warehouse.spark, num_rows, seed, as_of))
        .groupBy("status")
        .agg(
            count("*").alias("transaction_count"),
            mean("amount").alias("avg_amount"),
            F.min("client_id").alias("min_client"),
            F.max("client_id").alias("max_client"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def bulk_collection_load(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    rows: int = 100_000,
    seed: int = 0,
    as_of: date | None = PERIOD_END,
) -> DataFrame:
    """Copy collections to an unconstrained table, append generated rows, and aggregate by type."""
    collections = read_table(spark, data_dir, "waste_collection")
    table = Warehouse(spark, output_dir).table("collection_large")
    parts = {
        "copied": table.replace(collections),
        "added": table.append(generate_collections(spark, rows, seed, as_of)),
    }
    counts = dict(
        row_counts({"read": collections, "stored": table.read()}, "part").collect()
    )
    verify(
        counts["stored"] == counts["read"] + rows,
        f"{rows} rows were added, but {counts}",
    )
    is_added = col("part") == "added"
    return (
        tagged_union(parts, "part")
        .groupBy("type_id")
        .agg(
            count("*").alias("num_collections"),
            count_if(is_added).alias("added_rows"),
            or_zero(total(when(~is_added, col("weight")))).alias("copied_weight"),
            total("weight").alias("total_weight"),
        )
    )


def _generate_series(spark: SparkSession, num_rows: int) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions)


def _days_before(as_of: date | None, days: Column) -> Column:
    return date_sub(lit(as_of) if as_of else current_date(), days.cast("int"))


def _to_amount(value: Column) -> Column:
    """Cast to decimal via integer hundredths, as a direct cast converts each double to a string."""
    return from_hundredths(rint(value * 100).cast("int")).cast(AMOUNT)
