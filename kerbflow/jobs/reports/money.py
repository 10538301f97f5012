"""Reports on collection costs and payment transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from kerbflow.functions.measures import TOTAL, mean, total
from kerbflow.jobs.reports.materials import with_client_and_type
from kerbflow.jobs.views import transactions
from kerbflow.sources.tables import Folders, read_table, read_tables


def client_monthly_cost(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute each client's monthly collection cost from the waste types' unit costs.

    Only positive weights are charged. The month's exact cost is rounded once, not per collection.
    """
    collections, clients, waste_types = read_tables(
        spark, data_dir, "waste_collection", "client", "waste_type"
    )
    enriched_df = with_client_and_type(
        collections.filter("weight > 0").drop("collector_id"),
        clients.select("client_id", "category"),
        waste_types.select("type_id", "unit_cost"),
    )
    month = trunc("date_collected", "month").alias("month_start")
    return enriched_df.groupBy("client_id", month, "category").agg(
        count("*").alias("collections"),
        total("weight").alias("total_weight"),
        F.round(F.sum(col("weight") * col("unit_cost")), 2)
        .cast(TOTAL)
        .alias("total_cost"),
    )


def transaction_status_stats(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the payment transaction count and average amount per status."""
    return (
        transactions(read_table(spark, data_dir, "orders"))
        .groupBy("status")
        .agg(count("*").alias("transaction_count"), mean("amount").alias("avg_amount"))
    )
