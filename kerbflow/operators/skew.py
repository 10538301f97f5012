"""Data skew detection: find hot keys with too many rows for a single task."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    broadcast,
    col,
    desc,
    xxhash64,
)

from kerbflow.sources.values import values_frame

HOT_KEY_ROWS_SETTING = "spark.kerbflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
KEY_HASH_COLUMN = "_key_hash"

# Expected number of sampled rows for a key at the threshold, giving an error of about 5%.
_SAMPLES_AT_THRESHOLD = 400
# A key below this fraction of the average rows per task cannot cause a straggler, at any size.
_NEGLIGIBLE_SHARE = 0.05

_profile_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is spread across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    threshold: int | None = None,
    *,
    with_nulls: bool = True,
) -> dict[int, int]:
    """Return the estimated row count of each hot key, indexed by key hash.

    There are at most as many entries as shuffle partitions, since any further key has fewer rows
    than the average task. The estimate affects only how rows are partitioned, never the results.
    It is cached per DataFrame and key columns.
    """
    spark = rows.sparkSession
    cache_key = (
        tuple(keys),
        threshold or get_hot_key_threshold(spark),
        get_shuffle_partitions(spark),
    )
    profiles = _profile_cache.setdefault(rows, {})
    if cache_key not in profiles:
        profiles[cache_key] = _profile(rows, *cache_key)
    return {
        key_hash: count
        for key_hash, count, has_null in profiles[cache_key]
        if with_nulls or not has_null
    }


def _profile(
    rows: DataFrame, keys: Sequence[str], threshold: int, tasks: int
) -> list[tuple[int, int, bool]]:
    sample_fraction = min(1.0, _SAMPLES_AT_THRESHOLD / threshold)
    has_null = reduce(or_, (col(key).isNull() for key in keys))
    # The rollup adds a grand total row with a null key hash.
    top_counts = (
        rows.select(xxhash64(*keys).alias(KEY_HASH_COLUMN), has_null.alias("has_null"))
        .sample(sample_fraction, seed=0)
        .rollup(KEY_HASH_COLUMN)
        .agg(
            (F.count("*") / sample_fraction).cast("bigint").alias("size"),
            bool_or("has_null"),
        )
        .filter(col("size") > threshold)
        .orderBy(desc("size"), asc_nulls_first(KEY_HASH_COLUMN))
        .take(tasks + 1)
    )
    return [
        row
        for row in top_counts[1:]
        if row.size > _NEGLIGIBLE_SHARE * top_counts[0].size / tasks
    ]


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those matching ``hot_keys`` and the rest."""
    hashes_df = values_frame(
        rows.sparkSession, zip(hot_keys), f"{KEY_HASH_COLUMN} bigint"
    )
    is_hot = xxhash64(*keys) == col(KEY_HASH_COLUMN)
    return (
        rows.join(broadcast(hashes_df), is_hot, "left_semi"),
        rows.join(broadcast(hashes_df), is_hot, "left_anti"),
    )
