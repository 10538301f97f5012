"""Streaming aggregations that tolerate out-of-order input.

The state holds one row per city and day, or per plant.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import DataStreamWriter

from kerbflow.functions.measures import TOTAL, total
from kerbflow.jobs.limits.plants import charges
from kerbflow.operators.joins import lookup
from kerbflow.operators.pruning import prune_by_key_ranges
from kerbflow.sources.incremental import UpsertTable
from kerbflow.sources.tables import Folders, read_tables
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming.feeds import (
    DEFAULT_BATCHES,
    Inbox,
    split_by_hash,
    split_feeds_by_quantile,
    pin_static_tables,
    replay,
)
from kerbflow.streaming.sinks import for_each_batch

_CITY_JOB = "city_daily_totals"
_PLANT_JOB = "plant_capacity"


def city_totals_table(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table of totals per city and day."""
    return UpsertTable(
        warehouse.table("city_daily_total_updates"), ["city", "date_collected"]
    )


def city_totals_writer(
    collections: DataFrame,
    clients: DataFrame,
    warehouse: Warehouse,
    *,
    like: DataFrame | None = None,
) -> DataStreamWriter:
    """Build a writer that upserts the totals of every city and day changed by a batch.

    ``like`` optionally provides historical rows of the stream, used to detect hot client keys when
    ``clients`` is too large to broadcast.
    """
    with_city = lookup(
        collections.select("collection_id", "client_id", "date_collected", "weight"),
        clients.select("client_id", "city"),
        "client_id",
        like=like,
    )
    totals = with_city.groupBy("city", "date_collected").agg(
        count("*").alias("number_of_collections"),
        total("weight").alias("total_waste_collected"),
    )
    writer = for_each_batch(
        totals, warehouse, _CITY_JOB, city_totals_table(warehouse).add
    )
    return writer.outputMode("update")


def stream_city_daily_totals(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the total weight per city and day, including late-arriving collections.

    Each batch upserts the totals it changed. ``city_totals_table`` reads the latest row per key.
    """
    collections, clients = read_tables(spark, data_dir, "waste_collection", "client")
    warehouse = Warehouse(spark, output_dir)
    pin_static_tables(warehouse, _CITY_JOB, client=clients)
    inbox = Inbox(warehouse, _CITY_JOB, "waste_collection")
    collections = inbox.undelivered(collections, "collection_id")
    writer = city_totals_writer(inbox.stream(), clients, warehouse, like=collections)
    replay(writer, {inbox: split_by_hash(collections, "collection_id", batches)})
    return city_totals_table(warehouse).read()


def plant_capacity_table(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table of remaining capacity per plant."""
    return UpsertTable(warehouse.table("plant_capacity_updates"), ["plant_id"])


def plant_capacity_writer(
    disposals: DataFrame,
    collections: DataFrame,
    plants: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Initialise all plants at full capacity and build a writer that upserts each batch's changes.

    ``collections`` is pruned to each batch's key ranges, so keep it sorted by ``collection_id``.
    """
    capacities = plant_capacity_table(warehouse)
    initial_capacity = col("capacity").cast(TOTAL).alias("remaining_capacity")
    capacities.open_with(
        plants.select("plant_id", expr("0L AS disposals_charged"), initial_capacity)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        plant_usage = (
            charges(batch, prune_by_key_ranges(collections, batch, "collection_id"))
            .groupBy("plant_id")
            .agg(count("*").alias("disposals"), total("weight").alias("weight"))
        )
        updated_capacities = plant_usage.join(
            capacities.rows_for(batch), "plant_id"
        ).selectExpr(
            "plant_id",
            "disposals_charged + disposals AS disposals_charged",
            f"cast(remaining_capacity - weight AS {TOTAL}) AS remaining_capacity",
        )
        capacities.add(updated_capacities, batch_id)

    return for_each_batch(disposals, warehouse, _PLANT_JOB, process_batch)


def stream_plant_capacity(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update each plant's remaining capacity as disposals arrive, without rejecting any.

    Each batch upserts the affected plants. ``plant_capacity_table`` reads the latest row per plant.
    The stream accepts disposals in any order. The input is replayed in collection id ranges, so
    that the collections are scanned only once across all batches.
    """
    disposals, collections, plants = read_tables(
        spark, data_dir, "disposal", "waste_collection", "processing_plant"
    )
    warehouse = Warehouse(spark, output_dir)
    pin_static_tables(
        warehouse, _PLANT_JOB, waste_collection=collections, processing_plant=plants
    )
    inbox = Inbox(warehouse, _PLANT_JOB, "disposal")
    disposals = inbox.undelivered(disposals, "disposal_id")
    writer = plant_capacity_writer(inbox.stream(), collections, plants, warehouse)
    replay(
        writer,
        {inbox: split_feeds_by_quantile([disposals], "collection_id", batches)[0]},
    )
    return plant_capacity_table(warehouse).read()
