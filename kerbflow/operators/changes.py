"""Inserts, updates and deletes as pure DataFrame transformations."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, min_by, struct, when
from pyspark.sql.types import StructField, StructType

from kerbflow.errors import ConstraintViolationError, SchemaMismatchError
from kerbflow.functions.measures import or_zero
from kerbflow.operators.key_sets import split_by_keys

# Metadata key for a column's default value. Column metadata is preserved in Parquet files.
_DEFAULT_METADATA_KEY = "kerbflow.default"


class DeleteResult(NamedTuple):
    """The remaining and deleted rows after a delete."""

    remaining: DataFrame
    deleted: DataFrame


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema's names, order and types."""
    columns = (
        col(field.name).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in schema
    )
    return df.select(*columns)


def add_column(table: DataFrame, name: str, data_type: str, default: str) -> DataFrame:
    """Add a column with a SQL default for existing rows and later inserts that omit it."""
    column = (
        expr(default)
        .cast(data_type)
        .alias(name, metadata={_DEFAULT_METADATA_KEY: default})
    )
    return table.select("*", column)


def get_column_default(field: StructField) -> Column:
    """Return the column's default expression, or null if it has none."""
    return expr(field.metadata.get(_DEFAULT_METADATA_KEY, "NULL"))


def prepare_inserts(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform rows to ``schema``. Omitted columns get their default or null; explicit nulls stay."""
    if unknown := set(df.columns) - set(schema.names):
        raise SchemaMismatchError(
            f"the table has no column {', '.join(sorted(unknown))}"
        )
    defaults = {
        field.name: get_column_default(field)
        for field in schema
        if field.name not in df.columns
    }
    return conform_to_schema(df.withColumns(defaults), schema)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key, plus any per-key ``aggs``."""
    return _one_per_key(df, keys, min_by, order_col, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_col`` per key, plus any per-key ``aggs``."""
    return _one_per_key(df, keys, max_by, order_col, aggs)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    select_fn: Callable,
    order_col: str,
    aggs: Sequence[Column],
) -> DataFrame:
    # An aggregate rather than a window: each task reduces a hot key to one row before the shuffle.
    values = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        select_fn(values, order_col).alias("_row"), *aggs
    )
    return deduplicated.select(*keys, "_row.*", *deduplicated.columns[len(keys) + 1 :])


def drop_conflicting_rows(
    table: DataFrame, inserts: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Return the first insert for each non-null key that is not already in the table."""
    candidates = first_per_key(inserts.filter(col(key).isNotNull()), [key], order_col)
    return candidates.join(table.select(key), key, "left_anti")


def update_where(
    table: DataFrame, condition: Column, values: Mapping[str, Any]
) -> DataFrame:
    """Set columns to constants or expressions where ``condition`` is true, and add ``updated``.

    The condition and all expressions are evaluated on the original row. Column types are preserved.
    """
    matches = condition.eqNullSafe(True)
    assignments = {
        name: when(matches, lit(value).cast(table.schema[name].dataType)).otherwise(
            col(name)
        )
        for name, value in values.items()
    }
    return table.withColumns({**assignments, "updated": matches})


def update_from(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite columns from ``updates``. Both sides must have at most one row per ``key``."""
    columns = [name for name in updates.columns if name != key]
    joined = table.join(
        updates.select(key, struct(*columns).alias("_new")), key, "left"
    )
    values = {name: col("_new")[name] for name in columns}
    return conform_to_schema(
        update_where(joined, col("_new").isNotNull(), values), table.schema
    )


def merge(
    table: DataFrame, changes: DataFrame, key: str, is_delete: Column
) -> DataFrame:
    """Apply deletes and full-row upserts. ``changes`` must have at most one row per key."""
    unchanged = table.join(changes.select(key), key, "left_anti")
    return unchanged.unionByName(changes.filter(~is_delete).select(table.columns))


def delete_where(table: DataFrame, condition: Column) -> DeleteResult:
    """Delete the rows for which ``condition`` is true. A null condition keeps the row."""
    matches = condition.eqNullSafe(True)
    return DeleteResult(table.filter(~matches), table.filter(matches))


def delete_keys(table: DataFrame, keys: DataFrame, key: str) -> DeleteResult:
    """Delete the rows whose ``key`` is in ``keys``, which must not contain duplicates."""
    deleted, remaining = split_by_keys(table, keys, key)
    return DeleteResult(remaining, deleted)


def referencing_rows(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Count the child rows that reference each parent ``key``, as ``referencing_rows``."""
    counts = child.groupBy(key).count()
    return parent.join(counts, key, "left").select(
        key, or_zero("count").alias("referencing_rows")
    )


def delete_unreferenced(
    parent: DataFrame, condition: Column, child: DataFrame, key: str
) -> DeleteResult:
    """Like :func:`delete_where`, but raise if a child row still references a deleted row."""
    result = delete_where(parent, condition)
    reference_counts = referencing_rows(result.deleted, child, key)
    if violation := reference_counts.filter("referencing_rows > 0").first():
        raise ConstraintViolationError(
            f"{key} {violation[key]} is still referenced by {violation.referencing_rows} rows"
        )
    return result
