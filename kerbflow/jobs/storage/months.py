"""Collections partitioned by month, so that a statement rewrites only the affected partitions.

This is an archive table: no constraints or limits are enforced, except that every row needs a date.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, trunc
from pyspark.sql.types import DateType, StructField, StructType

from kerbflow.errors import ConfigurationError, SchemaMismatchError
from kerbflow.functions.measures import or_zero, total
from kerbflow.jobs.changes.statements import Delete, Insert, Statement, Update
from kerbflow.operators.changes import delete_where, prepare_inserts, update_where
from kerbflow.operators.frames import union_all
from kerbflow.schemas import schema_of
from kerbflow.sources.partitioned import PartitionedTable
from kerbflow.sources.pins import require_same_rows
from kerbflow.sources.scratch import snapshot, temporary_snapshots
from kerbflow.sources.tables import Folders, find_table_folder, read_table
from kerbflow.sources.warehouse import Warehouse

MONTHLY_TABLE = "collection_by_month"
MONTH_COLUMN = "month_start"

_SOURCE_TABLE = "waste_collection"
_INITIAL_LABEL = "opening"


def get_monthly_store(warehouse: Warehouse, data_dir: Folders = ()) -> PartitionedTable:
    """Return the collections partitioned by ``month_start``, loading the input on first use.

    Raises an error if a later call supplies an input whose rows differ from the initial load.
    """
    schema = StructType(
        [*schema_of(_SOURCE_TABLE), StructField(MONTH_COLUMN, DateType())]
    )
    store = PartitionedTable(warehouse, MONTHLY_TABLE, schema, MONTH_COLUMN)
    if not store.labels():
        store.rewrite(
            (),
            _with_month(read_table(warehouse.spark, data_dir, _SOURCE_TABLE)),
            _INITIAL_LABEL,
        )
    elif find_table_folder(warehouse.spark, data_dir, _SOURCE_TABLE):
        pin_table = warehouse.table(f"inputs/{MONTHLY_TABLE}")
        input_df = read_table(warehouse.spark, data_dir, _SOURCE_TABLE)
        require_same_rows(
            pin_table, store.read(_INITIAL_LABEL), input_df, _SOURCE_TABLE
        )
    return store


def execute_partitioned_statement(
    statement: Statement, store: PartitionedTable, label: str | None = None
) -> DataFrame:
    """Apply a statement to all affected partitions at once, unless its ``label`` has already run.

    A predicate on ``month_start`` enables partition pruning. Returns
    ``(month_start, matched_rows, rows_after, total_weight, rewritten)`` for every month that is
    non-empty before or after the statement. Matched rows are counted in their original month.
    """
    label = label or f"statement{len(store.labels())}"
    version = f"{label}_{hashlib.sha256(statement.text().encode()).hexdigest()[:8]}"
    if version not in store.labels():
        if label in (existing.rpartition("_")[0] for existing in store.labels()):
            raise ConfigurationError(f"{label} has already run as another statement")
        _apply_statement(statement, store, version)
    return _summarise_changes(statement, store, version)


def monthly_store_changes(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Partition the collections by month, then update, move and delete rows by partition.

    Sets the latest collection's weight to 20 kg, moves collections dated 29 to 31 January 2024 to
    1 February, and deletes all before 15 August 2023. Returns, per statement and month, the
    matched row count, the resulting count and weight, and whether the partition was rewritten.
    """
    collections = read_table(spark, data_dir, _SOURCE_TABLE)
    store = get_monthly_store(Warehouse(spark, output_dir), data_dir)
    latest_id = collections.agg(or_zero(F.max("collection_id"))).first()[0]
    late_january = "date_collected BETWEEN DATE '2024-01-29' AND DATE '2024-01-31'"
    statements = (
        Update(MONTHLY_TABLE, {"weight": "20.00"}, f"collection_id = {latest_id}"),
        Update(MONTHLY_TABLE, {"date_collected": "DATE '2024-02-01'"}, late_january),
        Delete(MONTHLY_TABLE, "date_collected < DATE '2023-08-15'"),
    )
    return union_all(
        execute_partitioned_statement(statement, store, f"upkeep{n}").select(
            lit(n).alias("statement_no"), "*"
        )
        for n, statement in enumerate(statements, start=1)
    )


def _with_month(collections: DataFrame) -> DataFrame:
    return collections.withColumn(MONTH_COLUMN, trunc("date_collected", "month"))


def _filter_matching_rows(statement: Statement, stored_df: DataFrame) -> DataFrame:
    if isinstance(statement, Insert):
        return _with_month(prepare_inserts(statement.rows, schema_of(_SOURCE_TABLE)))
    return stored_df.filter(statement.where)


def _build_new_rows(statement: Statement, matched_df: DataFrame) -> DataFrame:
    if not isinstance(statement, Update):
        return matched_df if isinstance(statement, Insert) else matched_df.limit(0)
    if unknown_columns := set(statement.values) - set(schema_of(_SOURCE_TABLE).names):
        raise SchemaMismatchError(
            f"there is no column {', '.join(sorted(unknown_columns))} to set"
        )
    assignments = {name: expr(value) for name, value in statement.values.items()}
    return _with_month(update_where(matched_df, lit(True), assignments).drop("updated"))


def _apply_statement(
    statement: Statement, store: PartitionedTable, version: str
) -> None:
    matched_df = _filter_matching_rows(statement, store.read())
    with temporary_snapshots(matched_df.sparkSession):
        months = store.partitions_of(matched_df)
        # Materialise the new rows so non-deterministic expressions cannot change their partitions.
        new_df = snapshot(
            _build_new_rows(
                statement, _filter_matching_rows(statement, store.read(only=months))
            )
        )
        months |= store.partitions_of(new_df)
        unchanged_df = store.read(only=months)
        if not isinstance(statement, Insert):
            unchanged_df = delete_where(unchanged_df, expr(statement.where)).remaining
        store.rewrite(months, unchanged_df.unionByName(new_df), version)


def _summarise_changes(
    statement: Statement, store: PartitionedTable, version: str
) -> DataFrame:
    labels = store.labels()
    prev_version = labels[labels.index(version) - 1]
    changed_locations = (
        store.locations(prev_version).items() ^ store.locations(version).items()
    )
    # A dropped partition had all its rows matched, so these two DataFrames cover every month.
    matched_df = _filter_matching_rows(statement, store.read(prev_version)).select(
        MONTH_COLUMN, lit(True).alias("matched")
    )
    after_df = store.read(version).select(MONTH_COLUMN, "weight")
    return (
        matched_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy(MONTH_COLUMN)
        .agg(
            count("matched").alias("matched_rows"),
            count_if(isnull("matched")).alias("rows_after"),
            or_zero(total("weight")).alias("total_weight"),
        )
        .withColumn(
            "rewritten",
            col(MONTH_COLUMN)
            .cast("string")
            .isin({month for month, _ in changed_locations}),
        )
    )
