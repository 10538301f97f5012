"""Core table constraints, expressed as checks for existing or incoming rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from kerbflow.operators.constraints import Check, not_null, find_duplicate_keys
from kerbflow.operators.key_sets import with_membership
from kerbflow.rules import CORE_CHECKS
from kerbflow.schemas import (
    PARENT_TABLES,
    PRIMARY_KEYS,
    UNIQUE_COLUMNS,
    required_columns,
)
from kerbflow.sources.tables import Folders, read_table


def get_row_checks(table: str) -> list[Check]:
    """Return the table's row-level checks: its NOT NULL and CHECK constraints."""
    return [*map(not_null, required_columns(table)), *CORE_CHECKS.get(table, ())]


def parent_flag_name(parent: str) -> str:
    """Return the name of the column that flags whether the referenced row exists in ``parent``."""
    return f"_has_{parent}"


def with_key_checks(
    table: str,
    df: DataFrame,
    full_table_df: DataFrame,
    data_dir: Folders,
    columns: Collection[str],
) -> tuple[DataFrame, list[Check]]:
    """Return ``df`` with key validation flags, and the key constraint checks for ``columns``.

    ``full_table_df`` is the complete table, including ``df``. Parent tables are read from
    ``data_dir`` unless ``df`` already has their :func:`parent_flag_name` column.
    """
    flagged_df, checks = df, []
    primary_key = PRIMARY_KEYS[table]
    unique_key = UNIQUE_COLUMNS.get(table)
    key_constraints = (
        ("pk", "PRIMARY KEY", primary_key),
        ("unique", "UNIQUE", unique_key),
    )
    for prefix, kind, key in key_constraints:
        if key in columns:
            flag = f"_repeats_{key}"
            flagged_df = with_membership(
                flagged_df, find_duplicate_keys(full_table_df, key), key, flag, like=df
            )
            checks.append(
                Check(f"{prefix}_{key}", f"NOT {flag}", kind, f"{kind} ({key})")
            )
    for parent in PARENT_TABLES.get(table, ()):
        if (key := PRIMARY_KEYS[parent]) in columns:
            if (flag := parent_flag_name(parent)) not in df.columns:
                parent_df = read_table(df.sparkSession, data_dir, parent)
                flagged_df = with_membership(flagged_df, parent_df, key, flag, like=df)
            description = f"FOREIGN KEY ({key}) REFERENCES {parent}"
            checks.append(
                Check(
                    f"fk_{key}", f"{key} IS NULL OR {flag}", "FOREIGN KEY", description
                )
            )
    return flagged_df, checks
