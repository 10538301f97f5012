"""Tables maintained from change data capture (CDC) streams with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kerbflow.jobs.audit.trail import AuditTrail
from kerbflow.jobs.changes.merges import deciding_changes, merge_collection_changes
from kerbflow.operators.constraints import quarantine
from kerbflow.rules import CHANGE_CHECKS
from kerbflow.sources.incremental import IncrementalTable
from kerbflow.sources.journal import filter_new_rows
from kerbflow.sources.tables import Folders, read_table, read_tables
from kerbflow.sources.warehouse import Warehouse, run_concurrently
from kerbflow.streaming.feeds import (
    DEFAULT_BATCHES,
    Inbox,
    split_by_hash,
    split_by_range,
    pin_static_tables,
    replay,
)
from kerbflow.streaming.sinks import for_each_batch

_AUDIT_JOB = "audit"
_MERGE_JOB = "collection_merge"


def audit_writer(log: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each batch to the audit trail, rewriting entries after any late-arriving statement."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        AuditTrail(warehouse).extend(batch)

    return for_each_batch(log, warehouse, _AUDIT_JOB, process_batch)


def stream_audit(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Append statements to the disposal audit table as they arrive, maintaining running totals."""
    log = read_table(spark, data_dir, "disposal_log")
    warehouse = Warehouse(spark, output_dir)
    inbox = Inbox(warehouse, _AUDIT_JOB, "disposal_log")
    log = inbox.undelivered(log, "log_id")
    replay(
        audit_writer(inbox.stream(), warehouse),
        {inbox: split_by_range(log, "statement_id", batches)},
    )
    return AuditTrail(warehouse).table.read()


class LiveCollections:
    """A merge-on-read view of ``waste_collection`` and the latest change per collection ID.

    Each batch stores only its changes, which avoids rewriting the largest table. Applying a
    change is idempotent, so the base table can be rewritten at any time and at any frequency.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("waste_collection")
        changes = warehouse.table("live_collection_change")
        self.changes = IncrementalTable(changes, ["collection_id"], deciding_changes)

    def read(self) -> DataFrame:
        """Return the current collections, each with its ``last_change_id`` or null."""
        return merge_collection_changes(self.table.read(), self.changes.read())

    def rewrite(self) -> DataFrame:
        """Merge the changes into the base table for downstream jobs that read it directly."""
        return self.table.replace(self.read())


def collection_merge_writer(
    changes: DataFrame,
    collections: DataFrame,
    warehouse: Warehouse,
    *,
    rewrite_every: int = 100,
) -> DataStreamWriter:
    """Merge each batch of changes into :class:`LiveCollections`, seeded from ``collections``.

    The highest ``change_id`` wins regardless of arrival order. Invalid changes are quarantined.
    """
    live_collections = LiveCollections(warehouse)
    live_collections.table.replace(collections, "opening")
    quarantined = IncrementalTable(
        warehouse.table("live_collection_quarantine"), ["change_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = quarantine(batch, CHANGE_CHECKS)
        invalid_df = filter_new_rows(
            quarantined.table, invalid_df.distinct(), "change_id"
        )
        writes = (
            lambda: live_collections.changes.add(deciding_changes(valid_df), batch_id),
            lambda: quarantined.add(invalid_df, batch_id),
        )
        run_concurrently(warehouse.spark, writes)
        if (batch_id + 1) % rewrite_every == 0:
            live_collections.rewrite()

    return for_each_batch(changes, warehouse, _MERGE_JOB, process_batch)


def stream_collection_merge(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Apply a CDC stream with out-of-order and duplicate events to the collections table.

    A late-arriving older change never overwrites a newer one or restores a deleted row.
    """
    changes, collections = read_tables(
        spark, data_dir, "collection_change", "waste_collection"
    )
    warehouse = Warehouse(spark, output_dir)
    pin_static_tables(warehouse, _MERGE_JOB, waste_collection=collections)
    inbox = Inbox(warehouse, _MERGE_JOB, "collection_change")
    changes = inbox.undelivered(changes, "change_id")
    writer = collection_merge_writer(inbox.stream(), collections, warehouse)
    replay(writer, {inbox: split_by_hash(changes, "change_id", batches)})
    return LiveCollections(warehouse).rewrite()
