"""Test helpers for writing small input datasets and comparing job output with equivalent SQL."""

import io
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from kerbflow.operators.skew import HOT_KEY_ROWS_SETTING
from kerbflow.schemas import TABLES, schema_of

DAY = date(2024, 3, 4)
NOON = datetime(2024, 3, 4, 12)

# Simulate large inputs: disable automatic broadcast joins and lower the hot key threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "4",
}

# Default values for non-nullable columns that a test omits.
_DEFAULTS_BY_TYPE = {
    "bigint": 1,
    "string": "x",
    "boolean": True,
    "date": DAY,
    "timestamp_ntz": NOON,
    "decimal(10,2)": 1,
}


def sample_folder(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]):
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def records(columns: str, *rows: Sequence, **defaults) -> list[dict]:
    """Build row dicts from space-separated column names, value tuples and shared defaults."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet, leaving unspecified tables empty.

    Omitted columns are null if nullable and otherwise get the default for their type.
    """
    folder.mkdir(parents=True)
    for name in TABLES:
        schema = schema_of(name)
        rows = [
            {f.name: _get_field_value(row, f) for f in schema}
            for row in tables.pop(name, ())
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))
        pq.write_table(table, folder / f"{name}.parquet")
    assert not tables, f"no such tables: {list(tables)}"
    return str(folder)


def _get_field_value(row: Mapping, field):
    dtype = field.dataType.simpleString()
    value = row.get(field.name, None if field.nullable else _DEFAULTS_BY_TYPE[dtype])
    return (
        Decimal(str(value))
        if dtype.startswith("decimal") and value is not None
        else value
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the same columns and rows as the query, within float tolerance."""
    columns, expected = run_sql(sql, folder)
    actual = collect_sorted_rows(df)
    assert df.columns == columns
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, sorted(expected, key=_sort_key)):
        assert all(map(_values_match, got, wanted)), f"{got} instead of {wanted}"


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
