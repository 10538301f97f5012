"""Streaming join of pickups and disposals that may arrive in either order.

A match can arrive arbitrarily late, so a stream-stream join could never evict its state, and a hot
collection id would skew a single state partition. Instead, both sides are stored in a state table
sorted by collection id. Each micro-batch is joined only to the key ranges near its own ids, with
hot keys spread across partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff
from pyspark.sql.streaming import DataStreamWriter

from kerbflow.operators.joins import pair_join
from kerbflow.sources.incremental import IncrementalTable, batch_label, with_batch_id
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_tables
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming.feeds import (
    DEFAULT_BATCHES,
    Inbox,
    split_feeds_by_quantile,
    replay,
)
from kerbflow.streaming.sinks import for_each_batch

MATCHED_PAIR_TABLE = "matched_pair"

_JOB = "pair_matching"


def pair_matching_writer(
    pickups: DataFrame, disposal_log: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that joins pickups to inserted disposals on ``collection_id``.

    Each pair is appended to ``matched_pair`` exactly once.
    """
    state_table = IncrementalTable(
        warehouse.table("pair_matching_seen"), ["collection_id"]
    )
    pairs_table = warehouse.table(MATCHED_PAIR_TABLE)
    inserts = disposal_log.filter("op = 'INSERT' AND disposal_id IS NOT NULL")
    events = _select_pickups(pickups).unionByName(
        _select_disposals(inserts), allowMissingColumns=True
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = with_batch_id(batch, batch_id)
        stored = state_table.rows_for(batch)
        prior_rows = snapshot(
            (batch if stored is None else stored).filter(f"batch_id < {batch_id}")
        )
        disposals = batch.filter("log_id IS NOT NULL").distinct()
        new_disposals = disposals.join(
            _select_disposals(prior_rows), "log_id", "left_anti"
        )
        new_rows = state_table.add(
            batch.filter("log_id IS NULL").unionByName(new_disposals), batch_id
        )
        matches = _pairs(new_rows, prior_rows.unionByName(new_rows)).union(
            _pairs(prior_rows, new_rows)
        )
        pairs_table.append(matches, batch_label(batch_id))

    keyed_events = events.filter("collection_id IS NOT NULL")
    return for_each_batch(keyed_events, warehouse, _JOB, process_batch)


def stream_pair_matching(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Match pickups to disposals as they arrive, and return the pairs with their lag in days.

    The stream accepts rows in any order. The input is replayed in collection id ranges, so that no
    batch has to read the state written by earlier batches.
    """
    pickups, disposal_log = read_tables(
        spark, data_dir, "collection_fragment", "disposal_log"
    )
    warehouse = Warehouse(spark, output_dir)
    pickup_inbox = Inbox(warehouse, _JOB, "collection_fragment")
    log_inbox = Inbox(warehouse, _JOB, "disposal_log")
    pickups = pickup_inbox.undelivered(pickups, "arrival_no")
    disposal_log = log_inbox.undelivered(disposal_log, "log_id")
    feed_batches = split_feeds_by_quantile(
        [pickups, disposal_log], "collection_id", batches
    )
    feeds = dict(zip([pickup_inbox, log_inbox], feed_batches))
    replay(
        pair_matching_writer(pickup_inbox.stream(), log_inbox.stream(), warehouse),
        feeds,
    )
    return warehouse.table(MATCHED_PAIR_TABLE).read()


def _select_pickups(df: DataFrame) -> DataFrame:
    columns = ("collection_id", "arrival_no", "collection_date")
    return df.filter("arrival_no IS NOT NULL").select(*columns)


def _select_disposals(df: DataFrame) -> DataFrame:
    columns = ("collection_id", "log_id", "disposal_id", "disposal_date")
    return df.filter("log_id IS NOT NULL").select(*columns)


def _pairs(pickup_source: DataFrame, disposal_source: DataFrame) -> DataFrame:
    return pair_join(
        _select_pickups(pickup_source),
        _select_disposals(disposal_source),
        "collection_id",
    ).select(
        "arrival_no",
        "log_id",
        "collection_id",
        "disposal_id",
        datediff("disposal_date", "collection_date").alias("lag_days"),
    )
