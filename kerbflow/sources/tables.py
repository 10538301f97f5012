"""Readers that load input tables and validate them against their declared schemas."""

import os
from collections.abc import Sequence
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbflow.errors import ConfigurationError, MissingTableError, SchemaMismatchError
from kerbflow.schemas import WIDENED_COLUMN_TYPES, get_column_names, schema_of
from kerbflow.sources import filesystem
from kerbflow.sources.pins import require_same_rows
from kerbflow.sources.warehouse import Table, Warehouse, run_concurrently

# One or more data directories. A table is read from the first one that contains it.
Folders = str | os.PathLike | Sequence[str | os.PathLike]


def folder_list(data_dir: Folders) -> list[str]:
    """Return the directories to search, in order."""
    folders = [data_dir] if isinstance(data_dir, (str, os.PathLike)) else data_dir
    return [os.fspath(folder).rstrip("/") for folder in folders]


def find_table_folder(
    spark: SparkSession, data_dir: Folders, *names: str
) -> str | None:
    """Return the first directory that contains any of the named tables, or ``None``."""
    for folder in folder_list(data_dir):
        for path in (f"{folder}/{name}" for name in names):
            if (
                filesystem.exists(spark, f"{path}.parquet")
                or Table(spark, path).exists()
            ):
                return folder
    return None


def read_raw_table(spark: SparkSession, data_dir: Folders, name: str) -> DataFrame:
    """Read ``<name>.parquet`` or the warehouse table ``name``, without schema validation."""
    folder = find_table_folder(spark, data_dir, name)
    if folder is None:
        raise MissingTableError(
            f"table {name} is not in {', '.join(folder_list(data_dir))}"
        )
    path = f"{folder}/{name}.parquet"
    reader = spark.read
    if not filesystem.exists(spark, path):
        return Table(spark, f"{folder}/{name}").read()
    if version := filesystem.file_version(spark, path):
        reader = reader.schema(_file_schema(spark, path, version))
    return reader.parquet(filesystem.literal(path))


@lru_cache
def _file_schema(
    spark: SparkSession, path: str, version: tuple[int, int]
) -> StructType:
    """Infer a file's schema. Cached per file version because inference runs a Spark job."""
    return spark.read.parquet(filesystem.literal(path)).schema


def read_table(spark: SparkSession, data_dir: Folders, name: str) -> DataFrame:
    """Read a table's declared columns. Raise if any is missing or has the wrong type."""
    return _validate_table(read_raw_table(spark, data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: Folders, *names: str) -> list[DataFrame]:
    """Read several tables concurrently and return them in the order requested."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def open_separate_warehouse(
    spark: SparkSession, data_dir: Folders, output_dir: str | None
) -> Warehouse:
    """Open the output warehouse. Raise if it is also an input, which would double-count rows."""
    warehouse = Warehouse(spark, output_dir)
    if warehouse.folder in folder_list(data_dir):
        raise ConfigurationError(
            f"{warehouse.folder} cannot be both input and output of this job"
        )
    return warehouse


def get_or_seed_table(warehouse: Warehouse, data_dir: Folders, name: str) -> Table:
    """Return the warehouse table to append to, seeding it from the input on first use.

    Raise if the input has changed since seeding, because the copy would silently be stale.
    """
    table = warehouse.table(name)
    spark = warehouse.spark
    if not table.exists():
        table.replace(read_table(spark, data_dir, name), "opening")
    elif "opening" in table.labels():
        if find_table_folder(spark, data_dir, name) not in (None, warehouse.folder):
            verified_files = warehouse.table(f"inputs/{name}")
            input_df = read_table(spark, data_dir, name)
            require_same_rows(
                verified_files, table.read_part("opening"), input_df, name
            )
    return table


def _validate_table(df: DataFrame, name: str) -> DataFrame:
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in schema_of(name)
    }
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column)
        not in (dtype, WIDENED_COLUMN_TYPES.get((name, column), dtype))
    ]
    if mismatches:
        raise SchemaMismatchError(f"table {name}: {'; '.join(mismatches)}")
    return df.select(get_column_names(name))
