"""Compute digests of row sets and use them to find where two copies of a table differ.

A digest is derived from sums of the rows' SHA-256 hashes, so it is independent of row order
and can be partially aggregated in each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    to_json,
)
from pyspark.sql.types import IntegralType

from kerbflow.errors import (
    ConfigurationError,
    ConstraintViolationError,
    SchemaMismatchError,
)
from kerbflow.operators.frames import union_all
from kerbflow.operators.joins import lookup
from kerbflow.operators.pruning import prune_by_key_ranges
from kerbflow.sources.scratch import IterationSnapshots, snapshot

RANGE_WIDTHS = (65536, 4096, 256, 16, 1)
EMPTY_DIGEST = "0" * 32

# By default, JSON output truncates timestamps to milliseconds and uses the session time zone.
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_HASH_HALF_COLUMNS = ("_high", "_low")
_HASH_HALF_DIGITS = 15


def table_digest(df: DataFrame) -> DataFrame:
    """Return a single row with the table's row count (``rows``) and ``digest``."""
    return _hash_rows(df).agg(*_digest_aggregates())


def compare_ranges(
    local: DataFrame, remote: DataFrame, key: str, widths: Sequence[int] = RANGE_WIDTHS
) -> DataFrame:
    """Compare two copies of a table over progressively narrower ranges of an integer ``key``.

    Returns ``(range_width, range_start, local_rows, remote_rows, local_digest, remote_digest,
    is_equal)`` for each non-empty range of the first width, and for each narrower range inside
    a mismatched one. Each copy is hashed separately, and only the digests are joined. After the
    first level, each copy is rescanned once, pruned to the mismatched ranges; equal copies are not.
    """
    _require_comparable(local, remote, key, widths)
    copies = {"local": local, "remote": remote}
    levels = []
    hashes = {side: _hash_rows(df, key) for side, df in copies.items()}
    snapshots = {side: IterationSnapshots() for side in copies}
    for width in widths:
        levels.append(snapshot(_compare_at_width(hashes, key, width)))
        mismatched = levels[-1].filter("NOT is_equal").select("range_start")
        if len(levels) == 1 and not mismatched.filter("range_start IS NULL").isEmpty():
            raise ConstraintViolationError(
                f"the copies differ in rows that have no {key}"
            )
        if width == widths[-1] or mismatched.isEmpty():
            break
        for side, df in copies.items():
            if len(levels) == 1:
                hashes[side] = _hash_rows(
                    prune_by_key_ranges(df, mismatched.toDF(key), key, width=width), key
                )
            bucketed = hashes[side].withColumn("range_start", _range_start(key, width))
            hashes[side] = snapshots[side].keep(
                lookup(bucketed, mismatched, "range_start", "left_semi")
            )
    return union_all(levels)


def _require_comparable(
    local: DataFrame, remote: DataFrame, key: str, widths: Sequence[int]
) -> None:
    if schema_diff := set(local.dtypes) ^ set(remote.dtypes):
        raise SchemaMismatchError(
            f"the copies differ in their columns: {sorted(schema_diff)}"
        )
    if key not in local.columns or not isinstance(
        local.schema[key].dataType, IntegralType
    ):
        raise SchemaMismatchError(f"the copies have no integer column {key}")
    is_nested = all(
        wide > narrow > 0 == wide % narrow for wide, narrow in zip(widths, widths[1:])
    )
    if not (widths and widths[0] > 0 and is_nested):
        raise ConfigurationError(
            "each range width must be a proper divisor of the one before"
        )


def _hash_rows(df: DataFrame, *keys: str) -> DataFrame:
    # Cast strings to binary so that distinct values stay distinct even if they are invalid UTF-8.
    values = (
        col(f"`{name}`").cast("binary" if dtype == "string" else dtype).alias(name)
        for name, dtype in sorted(df.dtypes)
    )
    row_json = to_json(struct(*values), _LOSSLESS_JSON_OPTIONS)
    hashes = df.select(*keys, sha2(row_json, 256).alias("_sha"))
    hex_halves = (
        substring("_sha", 1 + i * _HASH_HALF_DIGITS, _HASH_HALF_DIGITS)
        for i in range(2)
    )
    halves = (conv(hex_half, 16, 10).cast("bigint") for hex_half in hex_halves)
    return hashes.select(*keys, *halves).toDF(*keys, *_HASH_HALF_COLUMNS)


def _digest_aggregates() -> list[Column]:
    sums = (F.sum(col(half).cast("decimal(19,0)")) for half in _HASH_HALF_COLUMNS)
    digest = substring(
        sha2(concat_ws(" ", count("*"), *sums), 256), 1, len(EMPTY_DIGEST)
    )
    return [count("*").alias("rows"), digest.alias("digest")]


def _range_start(key: str, width: int) -> Column:
    return col(key).cast("bigint") - pmod(key, lit(width))


def _compare_at_width(hashes: dict[str, DataFrame], key: str, width: int) -> DataFrame:
    local, remote = (
        df.groupBy(_range_start(key, width))
        .agg(*_digest_aggregates())
        .toDF("range_start", f"{side}_rows", f"{side}_digest")
        for side, df in hashes.items()
    )
    joined = local.join(remote, "range_start", "full").fillna(EMPTY_DIGEST)
    return joined.fillna(0, ["local_rows", "remote_rows"]).selectExpr(
        f"{width}L AS range_width",
        "range_start",
        "local_rows",
        "remote_rows",
        "local_digest",
        "remote_digest",
        "local_digest = remote_digest AS is_equal",
    )
