"""Approximate aggregates using mergeable sketches, whose size does not grow with the group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    trunc,
)

from kerbflow.functions.measures import AMOUNT, from_hundredths, to_hundredths
from kerbflow.operators.joins import lookup
from kerbflow.sources.tables import Folders, read_table, read_tables

# 2^14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_clients_served(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the number of distinct clients served per zone and month."""
    collections, collectors = read_tables(
        spark, data_dir, "waste_collection", "collector"
    )
    pickups = lookup(
        collections.select(
            "collection_id", "collector_id", "client_id", "date_collected"
        ),
        collectors.select("collector_id", "area_zone"),
        "collector_id",
    )
    client_count = hll_sketch_estimate(hll_sketch_agg("client_id", _HLL_PRECISION))
    return pickups.groupBy(
        "area_zone", trunc("date_collected", "month").alias("month_start")
    ).agg(count("*").alias("collections"), client_count.alias("clients_served"))


def approx_weight_quantiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the median and upper quantiles of positive pickup weights per waste type."""
    quantiles = percentile_approx(
        to_hundredths(col("weight")), list(_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    quantile_columns = (
        from_hundredths(quantiles[i]).cast(AMOUNT).alias(q)
        for i, q in enumerate(_QUANTILES)
    )
    return (
        read_table(spark, data_dir, "waste_collection")
        .filter("weight > 0")
        .groupBy("type_id")
        .agg(count("*").alias("collections"), *quantile_columns)
    )
