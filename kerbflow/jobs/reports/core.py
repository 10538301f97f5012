"""The five reports on the central schema, and the job that publishes them.

Weights are included regardless of sign. A collection is excluded from any report that requires
its missing parent row. Every sort ends with a unique column to avoid skew on frequent values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, desc_nulls_first

from kerbflow.functions.measures import or_zero, rounded_mean, total
from kerbflow.operators.frames import tagged_union
from kerbflow.operators.joins import lookup
from kerbflow.operators.sizes import guard_broadcast
from kerbflow.sources.tables import Folders, read_tables
from kerbflow.sources.warehouse import Warehouse

PLANT_SUMMARY_VIEW = "plant_processing_summary"

STATUS_COLUMNS = {
    "completed_processes": "Completed",
    "ongoing_processes": "Processing",
    "pending_processes": "Pending",
}


def waste_by_city(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the total weight and collection count per client city, by descending weight."""
    clients, collections = read_tables(spark, data_dir, "client", "waste_collection")
    client_totals = collections.groupBy("client_id").agg(
        total("weight").alias("weight"), count("*").alias("collections")
    )
    return (
        client_totals.join(
            guard_broadcast(clients.select("client_id", "city")), "client_id"
        )
        .groupBy("city")
        .agg(
            total("weight").alias("total_waste_collected"),
            F.sum("collections").alias("number_of_collections"),
        )
        .orderBy(desc("total_waste_collected"), "city")
    )


def top_recycling_collectors(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rank collectors by the total weight of recyclable waste they collected."""
    collectors, collections, waste_types = read_tables(
        spark, data_dir, "collector", "waste_collection", "waste_type"
    )
    recyclable_df = lookup(
        collections.select("collection_id", "collector_id", "type_id", "weight"),
        waste_types.filter("recyclable").select("type_id"),
        "type_id",
        "left_semi",
    )
    totals = recyclable_df.groupBy("collector_id").agg(
        total("weight").alias("total_recycling_weight"),
        count("*").alias("number_of_collections"),
        rounded_mean("weight").alias("average_weight_per_collection"),
    )
    collector_dim = collectors.selectExpr(
        "collector_id", "full_name AS collector_name", "area_zone"
    )
    return (
        guard_broadcast(collector_dim)
        .join(totals, "collector_id")
        .orderBy(desc("total_recycling_weight"), "collector_id")
    )


def plant_processing_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarise weight and statuses per plant and register a temp view. Idle plants sort first."""
    plants, disposals, collections = read_tables(
        spark, data_dir, "processing_plant", "disposal", "waste_collection"
    )
    disposals_with_weight = lookup(
        disposals.select("disposal_id", "collection_id", "plant_id", "status"),
        collections.select("collection_id", "weight"),
        "collection_id",
        "left",
    )
    status_counts = (
        count_if(col("status") == s).alias(name) for name, s in STATUS_COLUMNS.items()
    )
    plant_totals = disposals_with_weight.groupBy("plant_id").agg(
        count("*").alias("records"),
        total("weight").alias("total_waste_processed"),
        rounded_mean("weight").alias("average_waste_per_process"),
        *status_counts,
    )
    plant_dim = plants.select("plant_id", "plant_location", "supervisor", "capacity")
    guard_broadcast(plant_dim).join(plant_totals, "plant_id", "left").select(
        "plant_id",
        "plant_location",
        "supervisor",
        col("capacity").alias("remaining_capacity"),
        or_zero("records").alias("total_processed_records"),
        "total_waste_processed",
        "average_waste_per_process",
        *(or_zero(name).alias(name) for name in STATUS_COLUMNS),
    ).createOrReplaceTempView(PLANT_SUMMARY_VIEW)
    summary = spark.table(PLANT_SUMMARY_VIEW)
    return summary.orderBy(desc_nulls_first("total_waste_processed"), "plant_id")


def collection_details(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return collections with their collector, client and waste type names, newest first."""
    return _read_collections_with_names(spark, data_dir).orderBy(
        desc("date_collected"), "collection_id"
    )


def _read_collections_with_names(spark: SparkSession, data_dir: Folders) -> DataFrame:
    collections, collectors, clients, waste_types = read_tables(
        spark, data_dir, "waste_collection", "collector", "client", "waste_type"
    )
    dimensions = {
        "collector_id": collectors.selectExpr("collector_id", "full_name AS collector"),
        "client_id": clients.selectExpr("client_id", "client_name AS client"),
        "type_id": waste_types.selectExpr("type_id", "type_name AS waste_type"),
    }
    enriched_df = collections
    for join_key, dim_df in dimensions.items():
        enriched_df = lookup(enriched_df, dim_df, join_key, like=collections)
    return enriched_df.select(
        "collection_id", "collector", "client", "waste_type", "weight", "date_collected"
    )


def collector_totals(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each collector's vehicle capacity and total weight (null if idle, sorted first)."""
    collectors, collections = read_tables(
        spark, data_dir, "collector", "waste_collection"
    )
    totals = collections.groupBy("collector_id").agg(
        total("weight").alias("total_collected")
    )
    collector_dim = collectors.select(
        "collector_id", "full_name", "area_zone", "vehicle_capacity"
    )
    return (
        guard_broadcast(collector_dim)
        .join(totals, "collector_id", "left")
        .orderBy(desc_nulls_first("total_collected"), "collector_id")
    )


# Each report's builder and the weight column summed for its control total. Stored tables are
# unordered, so collection_details, which is as large as the collections table, skips its sort.
_PUBLISHED_REPORTS = {
    "waste_by_city": (waste_by_city, "total_waste_collected"),
    "top_recycling_collectors": (top_recycling_collectors, "total_recycling_weight"),
    "plant_processing_summary": (plant_processing_summary, "total_waste_processed"),
    "collection_details": (_read_collections_with_names, "weight"),
    "collector_totals": (collector_totals, "total_collected"),
}


def core_report_run(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Publish the five core reports as tables, and return control totals for the written data."""
    stored_tables = Warehouse(spark, output_dir).replace_all(
        {
            name: build_report(spark, data_dir)
            for name, (build_report, _) in _PUBLISHED_REPORTS.items()
        }
    )
    control_totals = {
        name: stored_tables[name].agg(
            count("*").alias("report_rows"),
            or_zero(total(weight_column)).alias("total_weight"),
        )
        for name, (_, weight_column) in _PUBLISHED_REPORTS.items()
    }
    return tagged_union(control_totals, "report")
