"""Helpers for idempotent micro-batch writes to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kerbflow.sources.scratch import temporary_snapshots
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming.feeds import job_folder


def checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, job: str
) -> DataStreamWriter:
    """Build a writer whose checkpoint is stored alongside its output tables."""
    checkpoint_path = f"{job_folder(warehouse, job)}/checkpoint"
    return stream.writeStream.option("checkpointLocation", checkpoint_path)


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a checkpointed writer that calls ``process_batch``, then cleans up its snapshots."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with temporary_snapshots(warehouse.spark):
            process_batch(batch, batch_id)

    return checkpointed_writer(stream, warehouse, job).foreachBatch(
        process_with_cleanup
    )
