"""Streaming routing of pickups to the fragment for their id, or to quarantine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, size, when
from pyspark.sql.streaming import DataStreamWriter

from kerbflow.functions.fragments import NODES, checksum_term, assign_node
from kerbflow.functions.measures import total
from kerbflow.operators.constraints import (
    REASONS_COLUMN,
    not_null,
    with_violation_reasons,
)
from kerbflow.operators.frames import aggregate_each
from kerbflow.rules import PICKUP_CHECKS
from kerbflow.schemas import TABLES
from kerbflow.sources.tables import Folders, read_table
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming.feeds import DEFAULT_BATCHES, Inbox, split_by_hash, replay
from kerbflow.streaming.sinks import checkpointed_writer

QUARANTINE = "quarantine"

_JOB = "fragment_routing"
_ROUTED_PICKUPS = "routed_pickups"


def routing_writer(pickups: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that partitions pickups by destination, ignoring the node that received them.

    A single file sink writes all three partitions, so each batch is committed atomically.
    """
    validated = with_violation_reasons(
        pickups, [not_null("collection_id"), *PICKUP_CHECKS]
    )
    destination = when(size(REASONS_COLUMN) > 0, QUARANTINE).otherwise(assign_node())
    return (
        checkpointed_writer(
            validated.withColumn("destination", destination), warehouse, _JOB
        )
        .format("parquet")
        .partitionBy("destination")
        .option("path", f"{warehouse.folder}/{_ROUTED_PICKUPS}")
    )


def routed_pickups(warehouse: Warehouse) -> DataFrame:
    """Read all committed pickups, with their ``destination`` and any violation ``reasons``."""
    schema = f"{TABLES['collection_fragment']}, {REASONS_COLUMN} array<string>, destination string"
    return warehouse.spark.read.schema(schema).parquet(
        f"{warehouse.folder}/{_ROUTED_PICKUPS}"
    )


def stream_fragment_routing(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Validate and route incoming pickups, and return each destination's control totals."""
    pickups = read_table(spark, data_dir, "collection_fragment")
    warehouse = Warehouse(spark, output_dir)
    inbox = Inbox(warehouse, _JOB, "collection_fragment")
    pickups = inbox.undelivered(pickups, "arrival_no")
    writer = routing_writer(inbox.stream(), warehouse)
    replay(writer, {inbox: split_by_hash(pickups, "arrival_no", batches)})

    def build_control_totals(destination: str) -> list[Column]:
        is_destination = col("destination") == destination
        return [
            count_if(is_destination).alias("row_count"),
            F.sum(when(is_destination, checksum_term())).alias("checksum"),
            total(when(is_destination, col("weight_kg"))).alias("total_weight"),
        ]

    control_totals = {
        destination: build_control_totals(destination)
        for destination in (*NODES, QUARANTINE)
    }
    return aggregate_each(routed_pickups(warehouse), control_totals, "destination")
