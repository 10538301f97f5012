"""Load the core schema, enforcing primary key, unique, check and foreign key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size

from kerbflow.errors import ConstraintViolationError, verify
from kerbflow.operators.constraints import (
    REASONS_COLUMN,
    Check,
    violates_any,
    not_null,
    with_violation_reasons,
)
from kerbflow.operators.frames import row_counts, tagged_union
from kerbflow.operators.joins import lookup, with_match_flag
from kerbflow.rules import CORE_CHECKS
from kerbflow.schemas import (
    PARENT_TABLES,
    PRIMARY_KEYS,
    UNIQUE_COLUMNS,
    required_columns,
)
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_tables
from kerbflow.sources.values import values_frame
from kerbflow.sources.warehouse import Warehouse

# Tables in each stage reference only tables from earlier stages.
_LOAD_STAGES = (
    ("collector", "client", "waste_type", "processing_plant"),
    ("waste_collection",),
    ("disposal",),
)


def core_schema_load(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Load the six core tables in dependency order and reconcile their row counts.

    A row that violates a check or unique constraint, or whose parent was not loaded, is written to
    its table's quarantine with all rejection reasons. A primary key violation or a missing
    required value fails the load before anything is written.
    """
    inputs = dict(zip(PRIMARY_KEYS, read_tables(spark, data_dir, *PRIMARY_KEYS)))
    rows_read = _validate_and_count_rows(inputs)
    warehouse = Warehouse(spark, output_dir)
    stored_tables: dict[str, DataFrame] = {}
    for stage in _LOAD_STAGES:
        outputs = {}
        for name in stage:
            validated = _with_rejection_reasons(name, inputs[name], stored_tables)
            outputs[name] = validated.filter(size(REASONS_COLUMN) == 0).drop(
                REASONS_COLUMN
            )
            outputs[f"{name}_quarantine"] = validated.filter(size(REASONS_COLUMN) > 0)
        stored_tables |= warehouse.replace_all(outputs)

    rows_written = dict(row_counts(stored_tables, "table_name").collect())
    summary = [
        (n, rows_read[n], rows_written[n], rows_written[f"{n}_quarantine"])
        for n in inputs
    ]
    for name, read, loaded, rejected in summary:
        verify(
            read == loaded + rejected,
            f"{name}: {read} read, {loaded} + {rejected} written",
        )
    schema = (
        "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint"
    )
    return values_frame(spark, summary, schema)


def _validate_and_count_rows(inputs: dict[str, DataFrame]) -> dict[str, int]:
    """Validate each table's primary key and required columns, and return the row counts."""
    keyed = {
        name: df.select(
            col(PRIMARY_KEYS[name]).alias("key"),
            violates_any([not_null(column) for column in required_columns(name)]).alias(
                "incomplete"
            ),
        )
        for name, df in inputs.items()
    }
    table_stats = (
        tagged_union(keyed, "table_name")
        .groupBy("table_name", "key")
        .agg(count("*").alias("rows"), count_if("incomplete").alias("incomplete"))
        .groupBy("table_name")
        .agg(F.sum("rows"), count_if(col("rows") > 1), F.sum("incomplete"))
    )
    counts = dict.fromkeys(inputs, 0)
    for name, num_rows, num_duplicate_keys, num_incomplete in table_stats.collect():
        if num_duplicate_keys or num_incomplete:
            raise ConstraintViolationError(
                f"{name}: {num_duplicate_keys} repeated primary keys, {num_incomplete} rows lack required values"
            )
        counts[name] = num_rows
    return counts


def _with_rejection_reasons(
    name: str, df: DataFrame, stored_tables: dict[str, DataFrame]
) -> DataFrame:
    primary_key = PRIMARY_KEYS[name]
    checks = list(CORE_CHECKS.get(name, ()))
    validated = df
    if unique_column := UNIQUE_COLUMNS.get(name):
        validated = lookup(
            validated,
            df.groupBy(unique_column).agg(F.min(primary_key).alias("holder")),
            unique_column,
        )
        checks.append(Check(f"unique_{unique_column}", f"{primary_key} = holder"))
    for parent in PARENT_TABLES.get(name, ()):
        foreign_key = PRIMARY_KEYS[parent]
        validated = with_match_flag(
            validated, stored_tables[parent], foreign_key, f"has_{parent}", like=df
        )
        checks.append(Check(f"fk_{foreign_key}", f"has_{parent}"))
    validated = with_violation_reasons(validated, checks).select(
        *df.columns, REASONS_COLUMN
    )
    # Valid and quarantine outputs share these rows, so materialise to join large tables only once.
    return snapshot(validated) if name in PARENT_TABLES else validated
