"""Scripts that run DML statements in order and resume after an interruption."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, lit

from kerbflow.functions.fragments import LOCAL_NODE
from kerbflow.functions.measures import or_zero, total
from kerbflow.jobs.changes.node_tables import PICKUPS_TABLE, TRIPLES_TABLE
from kerbflow.jobs.changes.statements import Delete, Insert, Statement, Update, execute
from kerbflow.jobs.changes.triggers import NODE_AUDIT_TABLE
from kerbflow.jobs.views import (
    NODE_DISPOSAL_COLUMNS,
    NODE_DISPOSALS_TABLE,
    get_inserted_disposals,
)
from kerbflow.operators.changes import first_per_key
from kerbflow.operators.constraints import violates_any
from kerbflow.operators.frames import union_all
from kerbflow.operators.key_sets import filter_by_keys
from kerbflow.rules import CORE_CHECKS
from kerbflow.schemas import PARENT_TABLES, PRIMARY_KEYS
from kerbflow.sources.pins import pin_inputs
from kerbflow.sources.scratch import temporary_snapshots
from kerbflow.sources.tables import Folders, read_tables, open_separate_warehouse
from kerbflow.sources.warehouse import Warehouse

_RESULT_COLUMNS = ("matched_rows", "violating_rows", "applied")


class ScriptRunner:
    """Runs numbered statements and stores each result with the metrics computed after it."""

    def __init__(
        self,
        name: str,
        warehouse: Warehouse,
        data_dir: Folders,
        get_metrics: Callable[[], dict[str, Column]] = dict,
    ):
        self._name = name
        self._warehouse = warehouse
        self._data_dir = data_dir
        self._figures = get_metrics
        self._outcomes: list[DataFrame] = []

    def run(self, statement: Statement) -> Row:
        """Execute the next statement, unless a previous run already did, and return its result."""
        statement_no = len(self._outcomes) + 1
        label = f"{self._name}{statement_no}"
        log_entry = execute(statement, self._warehouse, self._data_dir, label)
        result = log_entry.withColumns(
            {"statement_no": lit(statement_no), **self._figures()}
        )
        self._outcomes.append(
            self._warehouse.table(f"{self._name}_outcome").append(result, label)
        )
        return self._outcomes[-1].first()

    def run_and_retry(self, statement: Insert | Update) -> None:
        """Run a statement, then retry it without its rejected rows, or as a no-op if it applied."""
        if not (result := self.run(statement)).applied:
            self.run(statement.without_refused(self._warehouse, result.label))
        elif isinstance(statement, Insert):
            self.run(Insert(statement.table, statement.rows.limit(0)))
        else:
            self.run(Update(statement.table, statement.values, "false"))

    def outcomes(self) -> DataFrame:
        """Return one result row per statement run so far."""
        return union_all(self._outcomes)


def table_change_run(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Run DML that loads plants into an empty table, reduces capacities and deletes unused plants.

    Inserts the plants with a positive capacity. Then attempts to subtract 10,000 kg from every
    capacity, subtract 150.50 kg from capacities above 150.50 kg, delete all plants, and delete the
    plants without a disposal. A statement that would leave a capacity at zero or less, or delete a
    referenced plant, is rejected. Returns each statement's result and the table's totals after it.
    """
    table = "processing_plant"
    plants, _ = read_tables(spark, data_dir, table, "disposal")
    warehouse = open_separate_warehouse(spark, data_dir, output_dir)
    warehouse.table(table).replace(plants.limit(0), "emptied")
    runner = ScriptRunner("plant_change", warehouse, data_dir)
    runner.run(Insert(table, plants.filter("capacity > 0")))
    runner.run(Update(table, {"capacity": "capacity - 10000.00"}))
    runner.run(Update(table, {"capacity": "capacity - 150.50"}, "capacity > 150.50"))
    runner.run(Delete(table))
    runner.run(Delete(table, "NOT referenced"))
    return runner.outcomes().selectExpr(
        "statement_no",
        "substring_index(statement, ' ', 1) AS operation",
        *_RESULT_COLUMNS,
        "rows_after",
        "total_after AS total_capacity",
    )


def triggered_change_run(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Run DML on the related core tables with all constraints and triggers enforced.

    Inserts the valid collections, raises weights to a minimum of 100 kg, and inserts the valid
    disposals, which reduces their plants' capacity. Each of the three is retried without the rows
    that violated a vehicle or plant capacity limit. Finally, deletes the collections before
    15 January 2024, cascading to their disposals. Returns each statement's result and the stored
    totals after it.
    """
    tables = dict(zip(PRIMARY_KEYS, read_tables(spark, data_dir, *PRIMARY_KEYS)))
    collections = tables["waste_collection"]
    disposals = tables["disposal"]
    warehouse = open_separate_warehouse(spark, data_dir, output_dir)
    seed_tables = {
        "processing_plant": tables["processing_plant"].filter("capacity > 0"),
        "waste_collection": collections.limit(0),
        "disposal": disposals.limit(0),
    }
    _initialize_tables(warehouse, "core_change", tables, seed_tables)

    def build_valid_insert(table: str) -> Insert:
        valid_df = tables[table].filter(~violates_any(CORE_CHECKS[table]))
        for parent in PARENT_TABLES[table]:
            parent_df = (
                warehouse.table(parent).read()
                if parent in seed_tables
                else tables[parent]
            )
            valid_df = filter_by_keys(
                valid_df, parent_df, PRIMARY_KEYS[parent], reused=True
            )
        return Insert(table, valid_df, stable=True)

    def get_metrics() -> dict[str, Column]:
        return {
            "collection_rows": _row_count(warehouse, "waste_collection"),
            "total_weight": _column_sum(warehouse, "waste_collection", "weight"),
            "disposal_rows": _row_count(warehouse, "disposal"),
            "total_capacity": _column_sum(warehouse, "processing_plant", "capacity"),
        }

    runner = ScriptRunner("core_change", warehouse, data_dir, get_metrics)
    with temporary_snapshots(spark):
        runner.run_and_retry(build_valid_insert("waste_collection"))
    runner.run_and_retry(
        Update("waste_collection", {"weight": "100.00"}, "weight < 100.00")
    )
    with temporary_snapshots(spark):
        runner.run_and_retry(build_valid_insert("disposal"))
    runner.run(Delete("waste_collection", "date_collected < DATE '2024-01-15'"))
    return runner.outcomes().select("statement_no", *_RESULT_COLUMNS, *get_metrics())


def node_change_run(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Run DML on the local node's pickups, disposals and triples with its constraints enforced.

    The node starts with its pickups, deduplicated by earliest arrival, and no disposals. Raises
    weights to a minimum of 25 kg, subject to the stored daily limit, and inserts the logged
    disposals with new ids. Both are retried without their violating rows. Finally, deletes the
    landfill disposals and the triples containing a null. Applied disposal statements are audited.
    Returns each statement's result and the stored totals after it.
    """
    table_names = (PICKUPS_TABLE, "disposal_log", TRIPLES_TABLE)
    pickups, disposal_log, triples = tables = read_tables(spark, data_dir, *table_names)
    warehouse = open_separate_warehouse(spark, data_dir, output_dir)
    local_df = pickups.filter(
        (col("node") == LOCAL_NODE) & col("collection_id").isNotNull()
    )
    seed_tables = {
        PICKUPS_TABLE: first_per_key(local_df, ["collection_id"], "arrival_no").select(
            pickups.columns
        ),
        NODE_DISPOSALS_TABLE: disposal_log.select(*NODE_DISPOSAL_COLUMNS).limit(0),
        TRIPLES_TABLE: triples,
    }
    _initialize_tables(
        warehouse, "node_change", dict(zip(table_names, tables)), seed_tables
    )

    def get_metrics() -> dict[str, Column]:
        return {
            "total_weight": _column_sum(warehouse, PICKUPS_TABLE, "weight_kg"),
            "audit_rows": _row_count(warehouse, NODE_AUDIT_TABLE),
        }

    runner = ScriptRunner("node_change", warehouse, data_dir, get_metrics)
    runner.run_and_retry(
        Update(PICKUPS_TABLE, {"weight_kg": "25.00"}, "weight_kg < 25.00")
    )
    new_disposals = get_inserted_disposals(disposal_log).drop("log_id", "disposal_id")
    runner.run_and_retry(Insert(NODE_DISPOSALS_TABLE, new_disposals))
    runner.run(Delete(NODE_DISPOSALS_TABLE, "disposal_method = 'LANDFILL'"))
    runner.run(Delete(TRIPLES_TABLE, "s IS NULL OR p IS NULL OR o IS NULL"))
    return runner.outcomes().select(
        "statement_no", *_RESULT_COLUMNS, "rows_after", *get_metrics()
    )


def _initialize_tables(
    warehouse: Warehouse,
    script_name: str,
    inputs: dict[str, DataFrame],
    seed_tables: dict[str, DataFrame],
) -> None:
    """Write a script's initial tables once, and pin its inputs so reruns must use the same data."""
    pin_inputs(warehouse.table(f"{script_name}_input"), inputs)
    for name, df in seed_tables.items():
        warehouse.table(name).replace(df, f"{script_name}0")


def _row_count(warehouse: Warehouse, name: str) -> Column:
    table = warehouse.table(name)
    return (
        table.read().agg(count("*")).scalar()
        if table.exists()
        else lit(0).cast("bigint")
    )


def _column_sum(warehouse: Warehouse, name: str, column: str) -> Column:
    return warehouse.table(name).read().agg(or_zero(total(column))).scalar()
