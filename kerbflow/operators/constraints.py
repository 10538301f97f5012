"""Table constraints implemented as queries for violating rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from kerbflow.operators.frames import aggregate_each

REASONS_COLUMN = "reasons"


@dataclass(frozen=True)
class Check:
    """A named SQL condition. As with a CHECK constraint, only false violates it; null passes.

    ``wording`` replaces the condition in reports, for conditions that test a helper column.
    """

    name: str
    condition: str
    kind: str = "CHECK"
    wording: str | None = None

    @property
    def broken(self) -> Column:
        """A non-null predicate that is true for rows that violate the check."""
        return expr(f"({self.condition}) IS FALSE")


def not_null(column: str, name: str | None = None) -> Check:
    """Build a NOT NULL check for a column."""
    return Check(name or f"{column}_required", f"{column} IS NOT NULL", "NOT NULL")


def one_of(name: str, column: str, values: Sequence[str]) -> Check:
    """Build a check that a string column holds one of the allowed values."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    literals = ", ".join(f"'{value}'" for value in escaped)
    return Check(name, f"{column} IN ({literals})")


def violates_any(checks: Sequence[Check]) -> Column:
    """Return a non-null predicate that is true for rows that violate at least one check."""
    return Check(
        "all", " AND ".join(f"({check.condition})" for check in checks) or "true"
    ).broken


def with_violation_reasons(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``reasons``: the names of the checks that the row violates, in the given order."""
    names = array(*(when(check.broken, check.name) for check in checks))
    return df.withColumn(REASONS_COLUMN, array_compact(names.cast("array<string>")))


def quarantine(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid, adding ``reasons`` to the invalid rows."""
    is_invalid = violates_any(checks)
    return df.filter(~is_invalid), with_violation_reasons(df.filter(is_invalid), checks)


def violation_counts(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its definition, checked row count and violation count."""
    metrics = {
        check.name: [
            lit(check.wording or check.condition).alias("check_condition"),
            count("*").alias("rows_checked"),
            count_if(check.broken).alias("violations"),
        ]
        for check in checks
    }
    return aggregate_each(df, metrics, "constraint_name")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null values of ``key`` with their ``row_count``."""
    counts = (
        df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")
