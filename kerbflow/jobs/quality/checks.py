"""Read-only data quality checks that report violations for each constraint type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    datediff,
    explode,
    floor,
    inline,
    length,
    lit,
    rtrim,
    struct,
    when,
)

from kerbflow import rules
from kerbflow.operators.constraints import find_duplicate_keys
from kerbflow.operators.frames import tagged_union, union_all
from kerbflow.operators.joins import lookup
from kerbflow.schemas import PARENT_TABLES, PRIMARY_KEYS, required_columns
from kerbflow.sources.tables import Folders, read_table, read_tables

_UNIQUE_KEYS = (
    ("collection_fragment", "collection_id"),
    ("collector", "vehicle_no"),
    ("waste_type", "type_name"),
)

_DOMAINS = {
    "disposal": {"status": rules.DISPOSAL_STATUSES},
    "collection_fragment": {
        "status": rules.PICKUP_STATUSES,
        "waste_type": rules.WASTE_TYPES,
    },
    "disposal_log": {"disposal_method": rules.DISPOSAL_METHODS},
}

# The column covered by each core table's range check.
_RANGE_CHECK_COLUMNS = {
    "waste_type": "unit_cost",
    "processing_plant": "capacity",
    "waste_collection": "weight",
}

# Column size limits on the nodes: characters for strings, integer digits for numbers.
_NODE_COLUMN_SIZES = {
    "collection_fragment": {"waste_type": 20, "status": 15, "weight_kg": 6},
    "disposal_log": {"disposal_method": 20, "facility": 50},
}

_ROW_ID_COLUMNS = {
    **PRIMARY_KEYS,
    "collection_fragment": "arrival_no",
    "disposal_log": "log_id",
}


def check_not_null(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the required columns that are null in insert and update requests."""
    null_columns = (
        when(col(name).isNull(), name) for name in required_columns("waste_collection")
    )
    null_column_name = explode(array_compact(array(*null_columns))).alias("column_name")
    return (
        read_table(spark, data_dir, "collection_change")
        .filter("op IN ('INSERT', 'UPDATE')")
        .select("change_id", null_column_name, "op")
        .distinct()
    )


def check_unique(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List duplicate primary or unique key values, including duplicates across the two nodes."""
    duplicates = {
        f"{table}.{key}": find_duplicate_keys(
            read_table(spark, data_dir, table), key
        ).select(col(key).cast("string").alias("key_value"), "row_count")
        for table, key in _UNIQUE_KEYS
    }
    return tagged_union(duplicates, "key_name")


def check_foreign_key(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List foreign key violations in the core tables, one per child row and missing parent."""

    def find_orphans(child: str, parent: str) -> DataFrame:
        key = PRIMARY_KEYS[parent]
        child_df, parent_df = read_tables(spark, data_dir, child, parent)
        child_keys = child_df.select(col(PRIMARY_KEYS[child]).alias("row_id"), key)
        return lookup(child_keys, parent_df.select(key), key, "left_anti").select(
            lit(child).alias("child_table"),
            "row_id",
            lit(key).alias("column_name"),
            col(key).alias("missing_key"),
        )

    return union_all(
        find_orphans(child, parent)
        for child in PARENT_TABLES
        for parent in PARENT_TABLES[child]
    )


def check_range(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the core rows whose weight, capacity or unit cost is outside its allowed range."""

    def find_out_of_range(table: str, column: str) -> DataFrame:
        (check,) = rules.CORE_CHECKS[table]
        invalid_df = read_table(spark, data_dir, table).filter(
            f"NOT ({check.condition})"
        )
        return invalid_df.select(
            col(PRIMARY_KEYS[table]).alias("row_id"),
            lit(check.condition).alias("check_condition"),
            col(column).alias("bad_value"),
        )

    return tagged_union(
        {t: find_out_of_range(t, column) for t, column in _RANGE_CHECK_COLUMNS.items()},
        "table_name",
    )


def check_domain(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the occurrences of each invalid status, waste type or disposal method."""

    def find_invalid_values(table: str) -> DataFrame:
        violation_exprs = {
            f"{table}.{column}": when(~col(column).isin(*allowed), col(column))
            for column, allowed in _DOMAINS[table].items()
        }
        return _unpivot_violations(
            read_table(spark, data_dir, table), table, violation_exprs
        )

    return (
        union_all(map(find_invalid_values, _DOMAINS))
        .groupBy("column_name", col("finding").alias("bad_value"))
        .agg(count("*").alias("row_count"))
    )


def check_type_bounds(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the values that exceed the nodes' column size limits, ignoring trailing spaces."""

    def find_oversized_values(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        violation_exprs = {}
        for column, max_size in _NODE_COLUMN_SIZES[table].items():
            is_string = dict(df.dtypes)[column] == "string"
            size = length(
                rtrim(column) if is_string else floor(F.abs(column)).cast("string")
            )
            violation_exprs[column] = when(size > max_size, size)
        return _unpivot_violations(df, table, violation_exprs).withColumnRenamed(
            "finding", "actual_size"
        )

    return tagged_union(
        {table: find_oversized_values(table) for table in _NODE_COLUMN_SIZES},
        "table_name",
    )


def check_date_order(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the disposals whose processing date is earlier than their collection date."""
    disposals, collections = read_tables(
        spark, data_dir, "disposal", "waste_collection"
    )
    joined_df = lookup(
        disposals.select("disposal_id", "collection_id", "date_processed"),
        collections.select("collection_id", "date_collected"),
        "collection_id",
    )
    return joined_df.filter("date_processed < date_collected").select(
        "disposal_id",
        "collection_id",
        "date_collected",
        "date_processed",
        datediff("date_collected", "date_processed").alias("days_early"),
    )


def _unpivot_violations(
    df: DataFrame, table: str, violation_exprs: dict[str, Column]
) -> DataFrame:
    """Return one row per non-null finding. Deduplicate ``disposal_log`` last, when few rows remain."""
    structs = (
        struct(lit(name).alias("column_name"), expr.alias("finding"))
        for name, expr in violation_exprs.items()
    )
    violations = df.select(
        col(_ROW_ID_COLUMNS[table]).alias("row_id"), inline(array(*structs))
    )
    violations = violations.filter("finding IS NOT NULL")
    return violations.distinct() if table == "disposal_log" else violations
