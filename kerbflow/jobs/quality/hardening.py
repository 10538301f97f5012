"""Validate existing rows against named constraints and quarantine the violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from kerbflow.errors import verify
from kerbflow.jobs.quality.core_constraints import get_row_checks, with_key_checks
from kerbflow.jobs.views import NODE_DISPOSALS_TABLE, read_node_disposals
from kerbflow.operators.constraints import REASONS_COLUMN, quarantine, violation_counts
from kerbflow.operators.frames import row_counts, tagged_union
from kerbflow.rules import NODE_DISPOSAL_CHECKS, PICKUP_CHECKS
from kerbflow.schemas import PRIMARY_KEYS
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_table, read_tables
from kerbflow.sources.warehouse import Warehouse

_TABLE_NAMES = {"collection": "collection_fragment", "disposal": NODE_DISPOSALS_TABLE}
_REPORT_COLUMNS = (
    "constraint_name",
    "table_name",
    "check_condition",
    "rows_checked",
    "violations",
)


def quarantine_rows(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write the nodes' valid pickups, and quarantine the rest with all their failed checks."""
    pickups = read_table(spark, data_dir, "collection_fragment")
    valid_df, invalid_df = quarantine(pickups, PICKUP_CHECKS)
    stored_tables = Warehouse(spark, output_dir).replace_all(
        {"collection_fragment": valid_df, "collection_fragment_quarantine": invalid_df}
    )
    return stored_tables["collection_fragment_quarantine"].select(
        "arrival_no", "collection_id", REASONS_COLUMN
    )


def constraint_hardening(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Enforce the five node constraints on existing rows and report violations per constraint.

    Valid rows are written to ``collection_fragment`` and ``node_disposal`` for downstream jobs.
    Invalid rows are quarantined per table, along with the constraints they violate.
    """
    inputs = {
        "collection": (
            read_table(spark, data_dir, "collection_fragment"),
            PICKUP_CHECKS,
        ),
        "disposal": (
            snapshot(read_node_disposals(spark, data_dir)),
            NODE_DISPOSAL_CHECKS,
        ),
    }
    counts = {
        name: violation_counts(df, checks) for name, (df, checks) in inputs.items()
    }
    outputs = {
        "constraint_report": tagged_union(counts, "table_name").select(*_REPORT_COLUMNS)
    }
    for name, (df, checks) in inputs.items():
        outputs[_TABLE_NAMES[name]], outputs[f"{name}_quarantine"] = quarantine(
            df, checks
        )
    stored_tables = Warehouse(spark, output_dir).replace_all(outputs)
    report = stored_tables.pop("constraint_report")
    written_counts = dict(row_counts(stored_tables, "table_name").collect())
    for name, n_read in dict(
        report.select("table_name", "rows_checked").collect()
    ).items():
        n_valid = written_counts[_TABLE_NAMES[name]]
        n_invalid = written_counts[f"{name}_quarantine"]
        verify(
            n_valid + n_invalid == n_read,
            f"{name}: {n_read} rows read, {n_valid} + {n_invalid} written",
        )
    return report


def constraint_report(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List every constraint in the central schema with its type and violation count."""
    counts = {}
    for table, df in zip(PRIMARY_KEYS, read_tables(spark, data_dir, *PRIMARY_KEYS)):
        flagged_df, key_checks = with_key_checks(table, df, df, data_dir, df.columns)
        checks = [*get_row_checks(table), *key_checks]
        kind_by_name = create_map(
            *(lit(text) for c in checks for text in (c.name, c.kind))
        )
        counts_df = violation_counts(flagged_df, checks)
        counts[table] = counts_df.withColumn(
            "constraint_kind", kind_by_name[col("constraint_name")]
        )
    return tagged_union(counts, "table_name").select(
        *_REPORT_COLUMNS, "constraint_kind"
    )
