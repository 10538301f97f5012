"""Generic inserts, updates and deletes on stored tables, each applied or rejected atomically.

Conditions and values are SQL expressions over the table's columns. A statement is rejected if any
row would violate a key, not-null, check or foreign key constraint, a column type or a weight limit.
An applied statement also fires its table's triggers: capacity deduction, cascade delete or audit.

The matched rows and the validation result are stored first. Writing the target table commits the
statement, and any steps interrupted after the commit are completed before the next statement.
"""

import hashlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    count_if,
    expr,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from kerbflow.errors import ConfigurationError, SchemaMismatchError
from kerbflow.functions.measures import AMOUNT, TOTAL, or_zero, total
from kerbflow.jobs.changes.node_tables import (
    NODE_KEYS,
    with_generated_columns,
    with_node_checks,
)
from kerbflow.jobs.changes.triggers import (
    TRIGGER_TARGETS,
    CHARGED_WEIGHT_COLUMN,
    run_after_triggers,
    with_limit_checks,
)
from kerbflow.jobs.quality.core_constraints import get_row_checks, with_key_checks
from kerbflow.jobs.views import NODE_DISPOSALS_TABLE, read_node_disposals
from kerbflow.operators.changes import (
    conform_to_schema,
    get_column_default,
    delete_where,
)
from kerbflow.operators.constraints import REASONS_COLUMN, Check, with_violation_reasons
from kerbflow.operators.digests import table_digest
from kerbflow.operators.frames import union_all
from kerbflow.operators.joins import with_match_flag
from kerbflow.operators.key_sets import split_by_keys
from kerbflow.schemas import PARENT_TABLES, PRIMARY_KEYS
from kerbflow.sources.scratch import snapshot, temporary_snapshots
from kerbflow.sources.tables import Folders, get_or_seed_table, folder_list, read_tables
from kerbflow.sources.warehouse import Table, Warehouse

STATEMENT_LOG_TABLE = "statement_log"
# Key column of each table that statements can modify.
TABLE_KEYS = PRIMARY_KEYS | NODE_KEYS

_LATEST_RESULT_TABLE = "statement_verdict"
_MATCHED_ROWS_TABLE = "statement_rows"


class _StatementPlan(NamedTuple):
    """A statement's matched rows, the checks they must pass, and the resulting table."""

    matched: DataFrame
    checks: list[Check]
    after: DataFrame


@dataclass(frozen=True)
class Insert:
    """Insert rows. A missing column is generated, set to its default, or otherwise null.

    The rows are snapshotted before validation, unless they are ``stable``: deterministic and
    cheap to recompute.
    """

    table: str
    rows: DataFrame
    stable: bool = False

    def text(self) -> str:
        """Return the statement text, with a count and digest in place of its rows."""
        return f"INSERT INTO {self.table} {_describe_rows(self.rows)}"

    def without_refused(self, warehouse: Warehouse, label: str) -> "Insert":
        """Return a copy of the statement without the rows rejected when it ran as ``label``."""
        valid_df = _read_matched_rows(warehouse, label).filter(
            size(REASONS_COLUMN) == 0
        )
        return replace(self, rows=valid_df.select(self.rows.columns), stable=True)

    def effect(self, target_df: DataFrame, data_dirs: Folders) -> _StatementPlan:
        """Plan the insert against ``target_df`` without applying it."""
        new_df = with_generated_columns(self.table, self.rows, target_df)
        values = {field.name: get_column_default(field) for field in target_df.schema}
        values |= {name: col(name) for name in new_df.columns}
        stable = self.stable and set(target_df.columns) <= set(self.rows.columns)
        return _plan_write(
            self.table, "INSERT", new_df, values, target_df, data_dirs, stable=stable
        )


@dataclass(frozen=True)
class Update:
    """Update matching rows, excluding the keys in ``spared``. Values are evaluated on old rows."""

    table: str
    values: Mapping[str, str]
    where: str = "true"
    spared: DataFrame | None = None

    def text(self) -> str:
        """Return the statement as SQL."""
        assignments = ", ".join(
            f"{name} = {value}" for name, value in self.values.items()
        )
        except_clause = (
            "" if self.spared is None else f" EXCEPT {_describe_rows(self.spared)}"
        )
        return (
            f"UPDATE {self.table} SET {assignments} WHERE {self.where}{except_clause}"
        )

    def without_refused(self, warehouse: Warehouse, label: str) -> "Update":
        """Return a copy of the statement without the rows rejected when it ran as ``label``."""
        rejected_df = get_rejected_rows(warehouse, label)
        excluded_dfs = (
            [rejected_df] if self.spared is None else [rejected_df, self.spared]
        )
        excluded_keys = union_all(
            df.select(TABLE_KEYS[self.table]) for df in excluded_dfs
        )
        return replace(self, spared=excluded_keys)

    def effect(self, target_df: DataFrame, data_dirs: Folders) -> _StatementPlan:
        """Plan the update against ``target_df`` without applying it."""
        key, fk_checks = TABLE_KEYS[self.table], []
        unchanged_df, matched_df = delete_where(target_df, expr(self.where))
        if self.spared is not None:
            excluded_df, matched_df = split_by_keys(
                matched_df, self.spared, key, reused=True
            )
            unchanged_df = unchanged_df.unionByName(excluded_df)
        if key in self.values:
            matched_df = _with_referenced_flag(
                self.table, matched_df, data_dirs
            ).withColumn("_old", col(key))
            fk_checks.append(
                Check(f"{key}_still_referenced", f"NOT referenced OR {key} = _old")
            )
        values = {name: expr(value) for name, value in self.values.items()}
        plan = _plan_write(
            self.table, "UPDATE", matched_df, values, unchanged_df, data_dirs
        )
        return plan._replace(checks=plan.checks + fk_checks)


@dataclass(frozen=True)
class Delete:
    """Delete the rows matching a condition, which may use the ``referenced`` flag.

    Deleting a collection cascades to its disposals. The statement is rejected if it matches any
    other referenced row.
    """

    table: str
    where: str = "true"

    def text(self) -> str:
        """Return the statement as SQL."""
        return f"DELETE FROM {self.table} WHERE {self.where}"

    def effect(self, target_df: DataFrame, data_dirs: Folders) -> _StatementPlan:
        """Plan the delete against ``target_df`` without applying it."""
        fk_checks = []
        if (self.table, "DELETE") not in TRIGGER_TARGETS and _get_child_tables(
            self.table
        ):
            fk_checks.append(
                Check(f"{PRIMARY_KEYS[self.table]}_still_referenced", "NOT referenced")
            )
        if fk_checks or "referenced" in self.where.lower():
            target_df = _with_referenced_flag(self.table, target_df, data_dirs)
        remaining_df, matched_df = delete_where(target_df, expr(self.where))
        return _StatementPlan(matched_df, fk_checks, remaining_df.drop("referenced"))


Statement = Insert | Update | Delete


def execute(
    statement: Statement,
    warehouse: Warehouse,
    data_dir: Folders = (),
    label: str | None = None,
) -> DataFrame:
    """Apply or reject a statement, and return its row from the warehouse's statement log.

    Tables missing from the warehouse are read from ``data_dir``. Rerunning an interrupted
    statement, or one whose ``label`` is already logged, does not apply it twice.
    """
    if statement.table not in TABLE_KEYS:
        raise ConfigurationError(
            f"{statement.table} is neither a core table nor one of a node"
        )
    log = warehouse.table(STATEMENT_LOG_TABLE)
    text = statement.text()
    label = (
        label
        or f"statement{len(log.labels())}_{hashlib.sha256(text.encode()).hexdigest()[:8]}"
    )
    _finalize_latest_statement(warehouse)
    if label not in log.labels():
        with temporary_snapshots(warehouse.spark):
            _validate_and_apply(
                statement,
                warehouse,
                [warehouse.folder, *folder_list(data_dir)],
                label,
                text,
            )
        _finalize_latest_statement(warehouse)
    elif (logged_text := log.read_part(label).first().statement) != text:
        raise ConfigurationError(f"{label} has already run as: {logged_text}")
    return log.read_part(label)


def get_rejected_rows(warehouse: Warehouse, label: str) -> DataFrame:
    """Return a logged statement's rejected rows, each with the constraints it violates."""
    return _read_matched_rows(warehouse, label).filter(size(REASONS_COLUMN) > 0)


def _read_matched_rows(warehouse: Warehouse, label: str) -> DataFrame:
    table = warehouse.table(_MATCHED_ROWS_TABLE)
    attempts = [
        attempt for attempt in table.labels() if attempt.rpartition("_")[0] == label
    ]
    if not attempts:
        raise ConfigurationError(f"no statement has run as {label}")
    return table.read_part(attempts[-1])


def _validate_and_apply(
    statement: Statement,
    warehouse: Warehouse,
    data_dirs: Folders,
    label: str,
    text: str,
) -> None:
    """Store the matched rows and validation result, then write the target table if checks pass."""
    table = _get_or_copy_table(warehouse, data_dirs, statement.table)
    if trigger_target := TRIGGER_TARGETS.get((statement.table, _parse_operation(text))):
        _get_or_copy_table(warehouse, data_dirs, trigger_target)
    target_df = table.read()
    attempts_table = warehouse.table(_MATCHED_ROWS_TABLE)
    matched_df, checks, after_df = statement.effect(target_df, data_dirs)
    columns = [
        name
        for name in (*target_df.columns, CHARGED_WEIGHT_COLUMN)
        if name in matched_df.columns
    ]
    checked_df = with_violation_reasons(matched_df, checks).select(
        *columns, REASONS_COLUMN
    )
    checked_df = attempts_table.replace(
        checked_df, f"{label}_{len(attempts_table.labels())}"
    )
    violations = (
        when(bool_or(array_contains(REASONS_COLUMN, c.name)), c.name) for c in checks
    )
    result = checked_df.agg(
        lit(label).alias("label"),
        lit(statement.table).alias("table_name"),
        lit(text).alias("statement"),
        F.count("*").alias("matched_rows"),
        count_if(size(REASONS_COLUMN) > 0).alias("violating_rows"),
        array_compact(array(*violations).cast("array<string>")).alias(
            "broken_constraints"
        ),
    ).withColumn("applied", col("violating_rows") == 0)
    if (
        result := warehouse.table(_LATEST_RESULT_TABLE).replace(result).first()
    ).applied:
        if isinstance(statement, Insert) or not result.matched_rows:
            table.append(conform_to_schema(checked_df, target_df.schema), label)
        else:
            table.replace(conform_to_schema(after_df, target_df.schema), label)


def _finalize_latest_statement(warehouse: Warehouse) -> None:
    """Run the latest statement's pending triggers and log it, unless interrupted before commit."""
    result_table = warehouse.table(_LATEST_RESULT_TABLE)
    log = warehouse.table(STATEMENT_LOG_TABLE)
    if (
        not result_table.exists()
        or (result := result_table.read().first()).label in log.labels()
    ):
        return
    table = warehouse.table(result.table_name)
    label = result.label
    if result.applied:
        if label not in table.labels():
            return
        operation = _parse_operation(result.statement)
        run_after_triggers(
            warehouse,
            result.table_name,
            operation,
            _read_matched_rows(warehouse, label),
            label,
        )
    df = table.read()
    amount_sums = (
        or_zero(total(name)) for name, dtype in df.dtypes if dtype in (AMOUNT, TOTAL)
    )
    amount_sum = next(amount_sums, lit(None).cast(TOTAL))
    totals = struct(F.count("*").alias("rows_after"), amount_sum.alias("total_after"))
    log_entry = result_table.read().withColumn("totals", df.agg(totals).scalar())
    log.append(log_entry.select("*", "totals.*").drop("totals"), label)


def _get_or_copy_table(warehouse: Warehouse, data_dirs: Folders, name: str) -> Table:
    if name == NODE_DISPOSALS_TABLE and not warehouse.table(name).exists():
        warehouse.table(name).replace(read_node_disposals(warehouse.spark, data_dirs))
    return get_or_seed_table(warehouse, data_dirs, name)


def _parse_operation(text: str) -> str:
    return text.split()[0]


def _describe_rows(df: DataFrame) -> str:
    count, digest = table_digest(df).first()
    return f"{count} rows with digest {digest}"


def _plan_write(
    table: str,
    operation: str,
    df: DataFrame,
    values: Mapping[str, Column],
    unchanged_df: DataFrame,
    data_dirs: Folders,
    *,
    stable: bool = False,
) -> _StatementPlan:
    """Plan a write that sets ``values`` on ``df`` and unions the result with ``unchanged_df``."""
    typed_df = _cast_to_schema(df, values, unchanged_df.schema)
    # Snapshot so the written rows match the validated rows, even with non-deterministic values.
    new_df = typed_df if stable else snapshot(typed_df)
    after_df = unchanged_df.unionByName(conform_to_schema(new_df, unchanged_df.schema))
    flagged_df, limit_checks = with_limit_checks(
        table, operation, new_df, after_df, data_dirs
    )
    if table in NODE_KEYS:
        flagged_df, constraints = with_node_checks(table, flagged_df, after_df, values)
    else:
        flagged_df, key_checks = with_key_checks(
            table, flagged_df, after_df, data_dirs, values
        )
        constraints = [*get_row_checks(table), *key_checks]
    return _StatementPlan(
        flagged_df, [*_build_type_checks(values), *constraints, *limit_checks], after_df
    )


def _cast_to_schema(
    df: DataFrame, values: Mapping[str, Column], schema: StructType
) -> DataFrame:
    if unknown_columns := set(values) - set(schema.names):
        raise SchemaMismatchError(
            f"the table has no column {', '.join(sorted(unknown_columns))}"
        )
    casts = {
        name: value.try_cast(schema[name].dataType) for name, value in values.items()
    }
    cast_flags = {
        f"_fits_{name}": values[name].isNull() | casts[name].isNotNull()
        for name in values
    }
    return df.withColumns(casts | cast_flags)


def _build_type_checks(columns: Collection[str]) -> list[Check]:
    return [Check(f"{name}_fits_type", f"_fits_{name}") for name in columns]


def _get_child_tables(table: str) -> list[str]:
    return [child for child, parents in PARENT_TABLES.items() if table in parents]


def _with_referenced_flag(table: str, df: DataFrame, data_dirs: Folders) -> DataFrame:
    if not (children := _get_child_tables(table)):
        return df.withColumn("referenced", lit(False))
    key = PRIMARY_KEYS[table]
    foreign_keys = (
        child.select(key)
        for child in read_tables(df.sparkSession, data_dirs, *children)
    )
    return with_match_flag(df, union_all(foreign_keys).distinct(), key, "referenced")
