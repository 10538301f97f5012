"""Membership tests against a large key set, avoiding a shuffle of the rows where possible.

Integer keys are packed into a bitmap with 64 consecutive keys per word. The test is exact, and far
more sequential IDs can be broadcast as a bitmap than as a list. A set that is still too large, such
as one of sparse IDs, falls back to a shuffle join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_get, bit_or, call_function, col, lit, shiftright
from pyspark.sql.types import IntegralType

from kerbflow.operators.joins import lookup
from kerbflow.operators.sizes import fits_broadcast, is_estimated_small
from kerbflow.sources.scratch import snapshot

_WORD = "_key_word"
_BITS = "_key_bits"
_LISTED = "_key_listed"


def with_membership(
    rows: DataFrame,
    keys: DataFrame,
    on: str,
    flag_col: str,
    *,
    like: DataFrame | None = None,
    reused: bool = False,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is in ``keys``, which may have duplicates.

    Null keys never match. See :func:`lookup` for ``like``. If ``reused`` is set and the join needs
    a shuffle, the result is snapshotted so that the shuffle runs only once.
    """
    word_index, bit_index = col(on), lit(0)
    if all(isinstance(df.schema[on].dataType, IntegralType) for df in (rows, keys)):
        word_index, bit_index = _word_and_bit_index(col(on).cast("bigint"))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = (
        keys.dropna(subset=on)
        .groupBy(word_index.alias(_WORD))
        .agg(bit_or(mask).alias(_BITS))
    )
    # Spark cannot estimate the bitmap's size accurately until it is materialized.
    if reused or not is_estimated_small(bitmap):
        bitmap = snapshot(bitmap)
    skew_reference = None if like is None else like.select(word_index.alias(_WORD))
    joined = lookup(
        rows.withColumn(_WORD, word_index), bitmap, _WORD, "left", like=skew_reference
    )
    flagged = joined.select(
        *rows.columns, bit_get(_BITS, bit_index).eqNullSafe(1).alias(flag_col)
    )
    return snapshot(flagged) if reused and not fits_broadcast(bitmap) else flagged


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, on: str, *, reused: bool = False
) -> DataFrame:
    """Return the rows whose key is in ``keys``."""
    return split_by_keys(rows, keys, on, reused=reused)[0]


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: str, *, reused: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (matched, unmatched) by whether their key is in ``keys``."""
    flagged = with_membership(rows, keys, on, _LISTED, reused=reused)
    return flagged.filter(_LISTED).drop(_LISTED), flagged.filter(~col(_LISTED)).drop(
        _LISTED
    )


def _word_and_bit_index(key: Column) -> tuple[Column, Column]:
    return shiftright(key, 6), key.bitwiseAND(63).cast("int")
