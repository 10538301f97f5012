"""Build the audit trail from the disposal log and reconcile it with the disposal table."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    min_by,
    when,
)

from kerbflow.jobs.views import get_current_disposals
from kerbflow.operators.ordering import with_running_totals, with_previous
from kerbflow.sources.journal import filter_new_rows
from kerbflow.sources.tables import Folders, read_table
from kerbflow.sources.warehouse import Warehouse

AUDIT_KEY = "DISPOSAL_TOTALS"

_STATEMENT_COLUMNS = ("op", "changed_at", "audited")
_MAX_ENTRY_PARTS = 16


def get_audit_entries(log: DataFrame) -> DataFrame:
    """Select the log columns needed for auditing and deduplicate the rows."""
    affects_row = col("disposal_id").isNotNull().alias("touched")
    return log.select(
        "log_id", "statement_id", *_STATEMENT_COLUMNS, affects_row
    ).distinct()


def aggregate_by_statement(entries: DataFrame) -> DataFrame:
    """Return one row per statement, with its first log row's attributes and its row count delta."""
    sign = expr("CASE op WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END")
    return (
        entries.groupBy("statement_id")
        .agg(
            *(min_by(name, "log_id").alias(name) for name in _STATEMENT_COLUMNS),
            count_if("touched").alias("rows_affected"),
        )
        .withColumn("growth", sign * col("rows_affected"))
    )


class AuditTrail:
    """Incrementally maintained audit table whose contents do not depend on how the log is batched.

    New log entries are persisted first and then applied to the table, usually as an append. If an
    entry arrives late, at or before the last audited statement, the audit rows are recomputed from
    that entry's statement onward.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("disposal_audit")
        self._entries = warehouse.table("disposal_audit_entry")
        self._catch_up()

    def extend(self, log: DataFrame) -> None:
        """Update the audit trail with log rows that have not been processed yet."""
        if self._entries.part_count() > _MAX_ENTRY_PARTS:
            self._entries.combine_newest(lambda entries: entries.orderBy("log_id"))
        label = f"entries{len(self._deliveries()) + 1}"
        self._entries.append(
            filter_new_rows(self._entries, get_audit_entries(log), "log_id"), label
        )
        self._catch_up()

    def _deliveries(self) -> list[str]:
        return [
            label for label in self._entries.labels() if label.startswith("entries")
        ]

    def _catch_up(self) -> None:
        for label in set(self._deliveries()[-1:]) - set(self.table.labels()):
            last = self.table.last_row(col("audit_id"))
            min_id = (
                last
                and self._entries.read_part(label).agg(F.min("statement_id")).first()[0]
            )
            if min_id is None or min_id > last.statement_id:
                self.table.append(self._rows_after(last), label)
            else:
                unaffected = self.table.read().filter(col("statement_id") < min_id)
                last = unaffected.orderBy(desc("audit_id")).first()
                self.table.replace(unaffected.union(self._rows_after(last)), label)

    def _rows_after(self, last: Row | None) -> DataFrame:
        entries = self._entries.read()
        total = 0
        id_offset = 0
        if last:
            entries = entries.filter(col("statement_id") > last.statement_id)
            total, id_offset = last.aft_total, last.audit_id
        deltas = {"grown": col("growth"), "number": col("audited").cast("int")}
        audited = with_running_totals(
            aggregate_by_statement(entries), ["statement_id"], deltas
        ).filter("audited")
        return with_previous(audited, "number", "grown", "before").select(
            (col("number") + id_offset).alias("audit_id"),
            "statement_id",
            coalesce(col("before") + total, lit(total if last else None)).alias(
                "bef_total"
            ),
            (col("grown") + total).alias("aft_total"),
            "changed_at",
            lit(AUDIT_KEY).alias("key_col"),
            col("op").alias("operation_type"),
            "rows_affected",
        )


def disposal_audit_trail(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write one row per audited statement, with before and after row counts and rows affected.

    The before count comes from the previous audit row, so changes made while auditing was disabled
    appear as a jump in the totals. Later runs resume from the stored totals and backfill
    late-arriving log rows.
    """
    trail = AuditTrail(Warehouse(spark, output_dir))
    trail.extend(read_table(spark, data_dir, "disposal_log"))
    return trail.table.read()


def audit_verification(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare the audit trail's latest total with the disposal table's actual row count."""
    log = read_table(spark, data_dir, "disposal_log")
    statements = aggregate_by_statement(get_audit_entries(log))
    last_audited_id = statements.filter("audited").agg(F.max("statement_id")).scalar()
    audit_summary = statements.withColumn(
        "covered", col("statement_id") <= last_audited_id
    ).agg(
        count_if("audited").alias("audit_records"),
        count_if(~col("audited")).alias("unaudited_statements"),
        F.max(when(col("audited"), col("statement_id"))).alias("last_statement_id"),
        F.sum(when(col("covered"), col("growth"))).alias("last_aft_total"),
    )
    current_total = get_current_disposals(log).agg(count("*")).scalar()
    return audit_summary.select(current_total.alias("current_total"), "*").withColumn(
        "drift", col("current_total") - col("last_aft_total")
    )
