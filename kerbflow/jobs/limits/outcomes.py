"""Shared helpers for the ``outcome`` column that intake jobs assign to each request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from kerbflow.errors import ConstraintViolationError
from kerbflow.operators.joins import lookup
from kerbflow.sources.scratch import snapshot

ACCEPTED = "accepted"


def accepted(decisions: DataFrame) -> DataFrame:
    """Return the accepted requests."""
    return decisions.filter(col("outcome") == ACCEPTED)


def rejected(decisions: DataFrame) -> DataFrame:
    """Return the requests rejected for any reason."""
    return decisions.filter(col("outcome") != ACCEPTED)


def weighed(decisions: DataFrame) -> DataFrame:
    """Return requests that reached the limit check. These reserve their key even if rejected."""
    return decisions.filter(
        "outcome NOT IN ('invalid', 'unknown_reference', 'duplicate')"
    )


def reject_duplicates(
    requests: DataFrame, existing: DataFrame | None, key_col: str, order_col: str
) -> DataFrame:
    """Mark pending requests as 'duplicate' if their key is in ``existing`` or an earlier request.

    A request is pending while its outcome is null. Other rows in ``requests`` do not reserve a key.
    """
    candidates = requests.filter("outcome IS NULL").select(key_col, order_col)
    if existing is not None:
        candidates = candidates.unionByName(
            existing.select(key_col), allowMissingColumns=True
        )
    is_new_key = F.count(order_col) == F.count("*")
    duplicate_keys = (
        candidates.groupBy(key_col)
        .agg(
            when(is_new_key, F.min(order_col)).alias("_winner"),
            F.count("*").alias("_claims"),
        )
        .filter("_claims > 1")
    )
    is_duplicate = col("_claims").isNotNull() & ~col(order_col).eqNullSafe(
        col("_winner")
    )
    return (
        lookup(requests, duplicate_keys, key_col, "left")
        .withColumn("outcome", coalesce("outcome", when(is_duplicate, "duplicate")))
        .select(requests.columns)
    )


def require_all_accepted(decisions: DataFrame) -> DataFrame:
    """Return the decisions, or raise with rejection counts by outcome if any were rejected."""
    decisions = snapshot(decisions)
    if rejection_counts := rejected(decisions).groupBy("outcome").count().collect():
        summary = ", ".join(
            f"{count} {outcome}" for outcome, count in sorted(rejection_counts)
        )
        raise ConstraintViolationError(f"strict load refused: {summary}")
    return decisions
