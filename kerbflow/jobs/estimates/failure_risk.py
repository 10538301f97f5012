"""Predict which loads fail in processing.

The model is a logistic regression on load weight, waiting time, and target encodings of waste type
and plant. Each encoding is a single feature, so the model stays small regardless of the number of
plants.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from kerbflow.functions.measures import or_zero
from kerbflow.operators.joins import lookup
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_tables

# Each target encoding is smoothed with a prior of this many loads at the overall failure rate.
_SMOOTHING_WEIGHTS = {"type_id": 20, "plant_id": 100}
_NUM_FOLDS = 5
_REGULARISATION = 1e-4
_TOLERANCE = 1e-5
# Round coefficients for reproducible scores: their low-order bits depend on task completion order.
_COEFFICIENT_DECIMALS = 4


def disposal_failure_risk(
    spark: SparkSession, data_dir: Folders, *, score_from: date = date(2024, 4, 1)
) -> DataFrame:
    """Train on disposals finished before ``score_from`` and score those on or after that date."""
    loads = snapshot(
        _build_load_features(
            *read_tables(spark, data_dir, "disposal", "waste_collection")
        )
    )
    is_scoring = col("date_processed") >= score_from
    is_training = ~is_scoring & col("failed").isNotNull()
    train_df = loads.filter(is_training)
    train_count, failure_count = train_df.agg(count("*"), count_if("failed")).first()
    prior_rate = (failure_count + 1) / (train_count + 2)
    if failure_count in (0, train_count):
        scored_df = loads.filter(is_scoring).withColumn(
            "failure_probability", lit(prior_rate)
        )
    else:
        encodings = {
            key: _fit_target_encoding(train_df, key, prior_rate)
            for key in _SMOOTHING_WEIGHTS
        }
        encoded_df = snapshot(_with_target_encodings(loads, encodings, is_scoring))
        scored_df = _fit_and_score(encoded_df, is_training, is_scoring)
    return scored_df.select("disposal_id", "failed", "failure_probability")


def _build_load_features(disposals: DataFrame, collections: DataFrame) -> DataFrame:
    days_waited = datediff("date_processed", "date_collected")
    return lookup(
        disposals.drop("output_material"),
        collections.select("collection_id", "type_id", "date_collected", "weight"),
        "collection_id",
    ).select(
        "disposal_id",
        "date_processed",
        *_SMOOTHING_WEIGHTS,
        expr(
            "CASE status WHEN 'Failed' THEN true WHEN 'Completed' THEN false END AS failed"
        ),
        pmod(xxhash64("disposal_id"), _NUM_FOLDS).cast("int").alias("fold"),
        greatest("weight", lit(0)).cast("double").alias("weight"),
        greatest(days_waited, lit(0)).alias("days_waited"),
    )


def _fit_and_score(
    loads: DataFrame, is_training: Column, is_scoring: Column
) -> DataFrame:
    # Using both log and sqrt transforms lets the model fit how quickly each effect levels off.
    numeric_features = {
        f"{transform.__name__}_{column}": transform(column)
        for column in ("weight", "days_waited")
        for transform in (log1p, sqrt)
    }
    feature_columns = [
        *numeric_features,
        *(f"{key}_record" for key in _SMOOTHING_WEIGHTS),
    ]
    loads = loads.withColumns(
        {**numeric_features, "label": col("failed").cast("double")}
    )
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    estimator = LogisticRegression(regParam=_REGULARISATION, tol=_TOLERANCE)
    model = estimator.fit(assembler.transform(loads.filter(is_training)))
    # Score with a column expression to avoid serialising the model and its session into tasks.
    terms = zip(
        [lit(1), *map(col, feature_columns)], [model.intercept, *model.coefficients]
    )
    log_odds = sum(
        value * round(float(coef), _COEFFICIENT_DECIMALS) for value, coef in terms
    )
    return loads.filter(is_scoring).withColumn(
        "failure_probability", 1 / (1 + exp(-log_odds))
    )


def _fit_target_encoding(train_df: DataFrame, key: str, prior_rate: float) -> DataFrame:
    """Compute each key's smoothed log odds of failure relative to all loads.

    Returns an array per key: one out-of-fold encoding per fold, then one fitted on all folds.
    Training rows use the encoding that excludes their own fold, to prevent target leakage.
    """

    def encode_out_of_fold(fold: int) -> Column:
        is_included = col("fold") != fold
        failed = count_if(is_included & col("failed")) / prior_rate
        completed = count_if(is_included & ~col("failed")) / (1 - prior_rate)
        return log(
            (failed + _SMOOTHING_WEIGHTS[key]) / (completed + _SMOOTHING_WEIGHTS[key])
        )

    return train_df.groupBy(key).agg(
        array(*map(encode_out_of_fold, range(_NUM_FOLDS + 1))).alias("records")
    )


def _with_target_encodings(
    loads: DataFrame, encodings: dict[str, DataFrame], is_scoring: Column
) -> DataFrame:
    """Add each target encoding as ``<key>_record``. Unseen types and plants get 0 (the prior)."""
    encoding_index = when(is_scoring, _NUM_FOLDS).otherwise(col("fold"))
    encoded_df = loads
    for key, lookup_df in encodings.items():
        encoded_df = (
            lookup(encoded_df, lookup_df, key, "left", like=loads)
            .withColumn(f"{key}_record", or_zero(col("records")[encoding_index]))
            .drop("records")
        )
    return encoded_df
