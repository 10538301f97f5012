"""Size checks that decide whether a DataFrame is small enough to broadcast."""

from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from kerbflow.sources.scratch import is_snapshot_file

# The broadcast threshold is meant for compressed files, so decoded data may be this much larger.
_DECODED_SIZE_RATIO = 10
_UNBOUNDED_TYPES = ("string", "binary", "array<", "map<", "variant")


def is_estimated_small(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the broadcast threshold."""
    return _estimated_bytes(df) <= _broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether both the estimated and decoded sizes of ``df`` allow a broadcast.

    Dictionary encoding lets a small file expand to any amount of text, so variable-width columns
    are measured, once per plan and set of files. Snapshots are not dictionary-encoded.
    """
    if not is_estimated_small(df):
        return False
    if not _unbounded_columns(df) or all(
        map(is_snapshot_file, files := df.inputFiles())
    ):
        return True
    cache_key = _TableCacheKey(
        df.semanticHash(), frozenset(files), _estimated_bytes(df), df
    )
    return _decoded_bytes(cache_key) <= _DECODED_SIZE_RATIO * _broadcast_threshold(df)


def guard_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if ``df`` is estimated small but is too large once decoded."""
    return df.hint("merge") if is_estimated_small(df) and not fits_broadcast(df) else df


@dataclass(frozen=True)
class _TableCacheKey:
    """Cache key that identifies a DataFrame by its plan, input files and size estimate."""

    plan: int
    files: frozenset[str]
    estimate: int
    table: DataFrame = field(compare=False)


@lru_cache
def _decoded_bytes(reading: _TableCacheKey) -> int:
    df = reading.table.toDF(*(f"column_{i}" for i in range(len(reading.table.columns))))
    byte_lengths = (octet_length(df[i].cast("string")) for i in _unbounded_columns(df))
    return sum(df.agg(*(zeroifnull(F.sum(length)) for length in byte_lengths)).first())


def _unbounded_columns(df: DataFrame) -> list[int]:
    dtypes = (dtype for _, dtype in df.dtypes)
    return [
        i for i, dtype in enumerate(dtypes) if any(t in dtype for t in _UNBOUNDED_TYPES)
    ]


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
