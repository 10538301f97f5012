"""Forecast the daily collected weight for each city.

A day's forecast is the city's level times a day-of-week factor. The factors are pooled over all
cities, because small cities have too few pickups to estimate their own. The level is an
exponentially weighted mean, so it tracks seasonal changes.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    current_date,
    datediff,
    explode,
    lit,
    sequence,
)

from kerbflow.functions.measures import or_zero, total
from kerbflow.operators.joins import lookup
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_tables

HALF_LIFE_DAYS = 28


def city_weight_forecast(
    spark: SparkSession, data_dir: Folders, *, horizon_days: int = 28
) -> DataFrame:
    """Backtest each city's daily weight forecast on the last ``horizon_days`` days.

    Only earlier days are used for training. Returns the predicted and actual weights.
    """
    collections, clients = read_tables(spark, data_dir, "waste_collection", "client")
    pickups = collections.filter("weight > 0").drop("collector_id", "type_id")
    daily_totals = snapshot(
        lookup(pickups, clients.select("client_id", "city"), "client_id")
        .groupBy("city", col("date_collected").alias("day"))
        .agg(total("weight").alias("weight"))
    )
    (last_day,) = daily_totals.agg(coalesce(F.max("day"), current_date())).first()
    start = last_day - timedelta(days=horizon_days - 1)
    forecasts = forecast(daily_totals.filter(col("day") < start), start, horizon_days)
    return forecasts.join(daily_totals, ["city", "day"], "left").select(
        "city",
        col("day").alias("forecast_date"),
        or_zero("weight").alias("actual_weight"),
        "predicted_weight",
    )


def forecast(history: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start``, given earlier ``(city, day, weight)`` rows.

    Days missing from the history are treated as zero weight.
    """
    profile = lit(_compute_weekday_profile(history, start))
    forecast_dates = sequence(lit(start), lit(start + timedelta(days=horizon_days - 1)))
    return (
        history.groupBy("city")
        .agg(
            F.sum(_recency_weight(start) * col("weight"))
            .cast("double")
            .alias("recent_weight")
        )
        .withColumn("day", explode(forecast_dates))
        .withColumn(
            "predicted_weight", col("recent_weight") * profile[F.weekday("day")]
        )
        .drop("recent_weight")
    )


def _recency_weight(start: date) -> Column:
    """Return a day's exponential decay weight, as a decimal so sums do not depend on row order."""
    return F.pow(0.5, datediff(lit(start), "day") / HALF_LIFE_DAYS).cast(
        "decimal(13,12)"
    )


def _compute_weekday_profile(history: DataFrame, start: date) -> list[float]:
    """Return each weekday's expected share of a city's recency-weighted total, Monday to Sunday."""
    calendar = history.agg(F.min("day").alias("first_day")).select(
        explode(sequence("first_day", lit(start - timedelta(days=1)))).alias("day")
    )
    daily_totals = history.groupBy("day").agg(total("weight").alias("weight"))
    weekday_stats = sorted(
        calendar.join(daily_totals, "day", "left")
        .groupBy(F.weekday("day"))
        .agg(avg(or_zero("weight")), F.sum(_recency_weight(start)))
        .collect()
    )
    weekday_means = {weekday: mean for weekday, mean, _ in weekday_stats}
    expected_total = sum(mean * recency for _, mean, recency in weekday_stats)
    if not expected_total:
        return [0.0] * 7
    default_mean = sum(weekday_means.values()) / len(weekday_means)
    return [
        float(weekday_means.get(weekday, default_mean) / expected_total)
        for weekday in range(7)
    ]
