"""Parquet streaming sources and helpers for replaying a stored table as a stream."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from kerbflow.errors import ConfigurationError
from kerbflow.operators.frames import union_all
from kerbflow.operators.joins import lookup
from kerbflow.schemas import schema_of
from kerbflow.sources import filesystem
from kerbflow.sources.pins import pin_inputs
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.warehouse import Table, Warehouse

DEFAULT_BATCHES = 3


class Inbox:
    """A landing directory for one table, to which batches are delivered atomically."""

    def __init__(self, warehouse: Warehouse, job: str, table: str):
        self._spark = warehouse.spark
        self._table = table
        self._folder = f"{job_folder(warehouse, job)}/inbox/{table}"
        self._deliveries = f"{filesystem.literal(self._folder)}/delivery-*"

    def stream(self) -> DataFrame:
        """Stream all existing and future batches using the table's declared schema."""
        return self._spark.readStream.schema(schema_of(self._table)).parquet(
            self._deliveries
        )

    def delivered(self) -> list[str]:
        """Return the names of the batches delivered so far."""
        folders = filesystem.glob_paths(self._spark, self._folder, "delivery-*")
        return [folder.removeprefix("delivery-") for folder in folders]

    def undelivered(
        self, df: DataFrame, key: str, *, ordered: bool = False
    ) -> DataFrame:
        """Return the rows whose ``key`` has not been delivered yet.

        Raise if a key was already delivered with different values or, for an ``ordered`` feed,
        if a new key is lower than the highest delivered key.
        """
        if not self.delivered():
            return df
        row_hash = xxhash64(to_json(struct(*df.columns)))
        sent_df = self._spark.read.schema(schema_of(self._table)).parquet(
            self._deliveries
        )
        joined_df = lookup(
            df, sent_df.groupBy(key).agg(F.min(row_hash).alias("_sent")), key, "left"
        )
        new_df = snapshot(joined_df.filter(~col("_sent").eqNullSafe(row_hash)))
        violations = {"was delivered with other values": col("_sent").isNotNull()}
        if ordered:
            max_key = sent_df.agg(F.max(key)).scalar()
            violations["comes after later ones were judged"] = col(key) < max_key
        for reason, condition in violations.items():
            if row := new_df.filter(condition).select(key).first():
                raise ConfigurationError(
                    f"{key} {row[key]} {reason}; give a new output folder"
                )
        return new_df.select(df.columns)

    def deliver(self, df: DataFrame, name: str) -> None:
        """Write a batch atomically, unless one with the same name already exists."""
        if name not in self.delivered():
            staging_path = f"{self._folder}/pending-{uuid.uuid4().hex}"
            df.write.parquet(staging_path)
            filesystem.rename(
                self._spark, staging_path, f"{self._folder}/delivery-{name}"
            )


def job_folder(warehouse: Warehouse, job: str) -> str:
    """Return the directory for a streaming job's checkpoint and inboxes."""
    return f"{warehouse.folder}/streams/{job}"


def pin_static_tables(warehouse: Warehouse, job: str, **tables: DataFrame) -> None:
    """Record the files of the static tables a stream joins to. Raise on resume if they changed."""
    pin_inputs(
        Table(warehouse.spark, f"{job_folder(warehouse, job)}/static_files"), tables
    )


def split_by_range(df: DataFrame, key: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into consecutive ``key`` ranges. Rows with the same key stay in one batch."""
    return split_feeds_by_sequence([(df, col(key))], num_batches)[0]


def split_feeds_by_sequence(
    feeds: Sequence[tuple[DataFrame, Column]], num_batches: int
) -> list[list[DataFrame]]:
    """Split each feed by its integer sequence key, using the same range boundaries for all."""
    keys = union_all(df.select(key.alias("key")) for df, key in feeds)
    min_key, max_key = keys.agg(F.min("key"), F.max("key")).fillna(0).first()
    starts = [
        min_key + (max_key - min_key + 1) * i // num_batches for i in range(num_batches)
    ]

    def split_feed(df: DataFrame, key: Column) -> list[DataFrame]:
        upper_filters = [key < start for start in starts[1:]] + [lit(True)]
        return [
            df.filter((key >= start) & upper)
            for start, upper in zip(starts, upper_filters)
        ]

    return [split_feed(*feed) for feed in feeds]


def split_feeds_by_quantile(
    feeds: Sequence[DataFrame], key: str, num_batches: int
) -> list[list[DataFrame]]:
    """Split feeds into batches at shared quantiles of the lookup ``key``.

    Each batch then reads its own range of a table sorted by that key, so a full backfill scans it
    once. Outlier keys do not skew the batch sizes, and null keys go in the first batch.
    """
    quantiles = [i / num_batches for i in range(1, num_batches)]
    keys = union_all(df.select(key) for df in feeds)
    bounds = quantiles and (
        keys.agg(percentile_approx(key, quantiles)).first()[0] or [0] * len(quantiles)
    )
    lower_filters = [lit(True), *(col(key) > bound for bound in bounds)]
    upper_filters = [
        *((col(key) <= bound) | col(key).isNull() for bound in bounds),
        lit(True),
    ]
    return [
        [df.filter(lower_filters[i] & upper_filters[i]) for i in range(num_batches)]
        for df in feeds
    ]


def split_by_hash(df: DataFrame, key: str, num_batches: int) -> list[DataFrame]:
    """Hash-partition ``df`` by ``key`` into batches of roughly equal size."""
    bucket = pmod(xxhash64(key), num_batches)
    return [df.filter(bucket == i) for i in range(num_batches)]


def drain(writer: DataStreamWriter) -> None:
    """Run a stream from its checkpoint until all available data has been processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    writer: DataStreamWriter, feeds: Mapping[Inbox, Sequence[DataFrame]]
) -> None:
    """Deliver one batch to each inbox at a time, draining the stream after each step.

    Any backlog left by an interrupted replay is processed first.
    """
    steps = list(zip(*feeds.values(), strict=True))
    if not steps:
        raise ConfigurationError("a replay needs at least one batch")
    if is_resuming := any(inbox.delivered() for inbox in feeds):
        drain(writer)
    for batches in steps:
        if is_resuming and all(batch.isEmpty() for batch in batches):
            continue
        for inbox, batch in zip(feeds, batches):
            inbox.deliver(batch, f"replayed-{len(inbox.delivered()) + 1}")
        drain(writer)
