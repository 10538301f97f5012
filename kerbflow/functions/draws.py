"""Deterministic pseudorandom numbers derived from a row id and a seed."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def uniform(id_column: str, seed: int, salt: str) -> Column:
    """Return a uniform random value in [0, 1), independent across row ids and salts.

    Unlike ``rand(seed)``, the result is stable across repartitioning and task retries.
    """
    bits = xxhash64(id_column, lit(seed).cast("bigint"), lit(salt))
    return shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)
