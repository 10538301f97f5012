"""Detect and reconcile deposits left inconsistent between the two ledgers by an interrupted run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, struct, when

from kerbflow.errors import verify
from kerbflow.functions.measures import or_zero, total
from kerbflow.jobs.federation.ledger import REMOTE_LEDGER
from kerbflow.operators.frames import aggregate_each, tagged_union
from kerbflow.schemas import get_column_names, schema_of
from kerbflow.sources.remote import Connection, RemoteDatabase
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import (
    Folders,
    read_table,
    read_tables,
    open_separate_warehouse,
)

_SIDES = ("local", "remote")
_VALUE_COLUMNS = ("description", "amount")


def find_discrepancies(local_df: DataFrame, remote_df: DataFrame) -> DataFrame:
    """Return the deposits missing or mismatched between the ledgers, with each side's values."""
    local_df, remote_df = (
        df.select("txn_id", struct(*_VALUE_COLUMNS).alias(side))
        for side, df in zip(_SIDES, (local_df, remote_df))
    )
    discrepancy = (
        when(col("remote").isNull(), "local_only")
        .when(col("local").isNull(), "remote_only")
        .otherwise("different")
    )
    values = (
        col(side)[name].alias(f"{side}_{name}")
        for side in _SIDES
        for name in _VALUE_COLUMNS
    )
    return (
        local_df.join(remote_df, "txn_id", "full")
        .filter(~col("local").eqNullSafe(col("remote")))
        .select("txn_id", discrepancy.alias("discrepancy"), *values)
    )


def ledger_in_doubt(
    spark: SparkSession, data_dir: Folders, *, connection: Connection | None = None
) -> DataFrame:
    """List the deposits that exist in only one ledger or differ between the two.

    The comparison is null-safe. Neither ledger is modified. With a connection, the remote ledger
    is read from the other branch's database instead of its export.
    """
    if connection is None:
        remote_df = read_table(spark, data_dir, "remote_ledger")
    else:
        remote_df = RemoteDatabase(spark, connection).read(
            REMOTE_LEDGER, schema_of("remote_ledger")
        )
    return find_discrepancies(read_table(spark, data_dir, "local_ledger"), remote_df)


def ledger_recovery(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    force_commit: bool = False,
) -> DataFrame:
    """Write the reconciled ledgers and return deposit counts and totals per ledger and outcome.

    A deposit missing from one ledger is rolled back or, with ``force_commit``, copied to that
    ledger and counted as committed. A deposit with conflicting values is marked as disputed and
    removed from both. Removed rows are written to ``ledger_quarantine``. The input is not
    modified, so an interrupted run is safe to retry.
    """
    ledgers = dict(
        zip(_SIDES, read_tables(spark, data_dir, "local_ledger", "remote_ledger"))
    )
    warehouse = open_separate_warehouse(spark, data_dir, output_dir)
    unmatched_outcome = "committed" if force_commit else "rolled_back"
    outcome = when(col("discrepancy") == "different", "disputed").otherwise(
        unmatched_outcome
    )
    discrepancies = snapshot(
        find_discrepancies(*ledgers.values()).withColumn("outcome", outcome)
    )
    in_doubt_by_side = {
        side: discrepancies.filter(
            col("discrepancy").isin("different", f"{side}_only")
        ).select(
            "txn_id",
            *(col(f"{side}_{name}").alias(name) for name in _VALUE_COLUMNS),
            "outcome",
        )
        for side in _SIDES
    }
    in_doubt_df = tagged_union(in_doubt_by_side, "ledger")
    is_committed = col("outcome") == "committed"
    matched_by_side = {
        side: df.join(discrepancies, "txn_id", "left_anti")
        for side, df in ledgers.items()
    }
    committed_df = in_doubt_df.filter(is_committed).select(
        get_column_names("local_ledger")
    )
    recovered = {
        f"{side}_ledger": df.unionByName(committed_df)
        for side, df in matched_by_side.items()
    }
    outputs = warehouse.replace_all(
        {**recovered, "ledger_quarantine": in_doubt_df.filter(~is_committed)}
    )
    unresolved_df = find_discrepancies(*(outputs[name] for name in recovered))
    verify(
        unresolved_df.isEmpty(), "the recovered ledgers still disagree about a deposit"
    )

    def summarize_outcomes(side: str) -> DataFrame:
        metrics = {
            name: [
                count_if(col("outcome") == name).alias("deposits"),
                or_zero(total(expr(f"if(outcome = '{name}', amount, 0)"))).alias(
                    "total_amount"
                ),
            ]
            for name in ("kept", unmatched_outcome, "disputed")
        }
        df = (
            matched_by_side[side]
            .withColumn("outcome", lit("kept"))
            .unionByName(in_doubt_by_side[side])
        )
        return aggregate_each(df, metrics, "outcome")

    return tagged_union({side: summarize_outcomes(side) for side in _SIDES}, "ledger")
