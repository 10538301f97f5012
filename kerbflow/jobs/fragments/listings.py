"""Pickup listings per node, optionally joined to collectors or to the other node's pickups."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    date_format,
    explode,
    expr,
    lit,
    when,
)

from kerbflow.functions.fragments import LOCAL_NODE, REMOTE_NODE
from kerbflow.jobs.fragments.layout import read_pickups
from kerbflow.jobs.progress import report_rows
from kerbflow.operators.joins import expand, lookup
from kerbflow.operators.ordering import BLOCK_COLUMN, ordered_blocks
from kerbflow.operators.sizes import fits_broadcast
from kerbflow.operators.skew import get_shuffle_partitions
from kerbflow.sources.remote import Connection
from kerbflow.sources.tables import Folders, read_table

HEAVY_LOCAL_KG = Decimal(15)
HEAVY_REMOTE_KG = Decimal(20)


def fragment_first_rows(
    spark: SparkSession,
    data_dir: Folders,
    *,
    rows: int = 5,
    ordered: bool = True,
    connection: Connection | None = None,
) -> DataFrame:
    """Return the remote fragment's first rows, sorted by collection ID if ``ordered`` is set."""
    pickups = read_pickups(spark, data_dir, connection)
    remote = _fragment(pickups, REMOTE_NODE).drop("node", "received_at")
    return (_sort_by_collection(remote) if ordered else remote).limit(rows)


def collections_in_weight_range(
    spark: SparkSession,
    data_dir: Folders,
    *,
    lightest: Decimal = Decimal(15),
    heaviest: Decimal = Decimal(35),
) -> DataFrame:
    """Return local pickups in an inclusive weight range, with collector name and vehicle type."""
    in_range = col("weight_kg").between(lightest, heaviest)
    return _sort_by_collection(
        _read_local_pickups_with_collector(spark, data_dir, in_range, "vehicle_type")
    )


def heavy_collections(
    spark: SparkSession, data_dir: Folders, *, above: Decimal = Decimal(16)
) -> DataFrame:
    """Return local pickups above a weight threshold, with a formatted date and collector zone.

    Logs the row count so the report can be reconciled against it.
    """
    heavy_pickups = _read_local_pickups_with_collector(
        spark, data_dir, col("weight_kg") > above, "area_zone"
    )
    report_rows(heavy_pickups, "heavy collections listed")
    formatted_date = date_format("collection_date", "yyyy-MM-dd")
    return _sort_by_collection(
        heavy_pickups.withColumn("collection_date", formatted_date)
    )


def cross_fragment_pairs(
    spark: SparkSession,
    data_dir: Folders,
    *,
    local_above: Decimal = HEAVY_LOCAL_KG,
    remote_above: Decimal = HEAVY_REMOTE_KG,
    connection: Connection | None = None,
) -> DataFrame:
    """Join each collector's local and remote pickups where either exceeds its weight threshold.

    Output size grows with the product of each collector's local and remote row counts; use
    ``cross_fragment_pair_counts`` to check it in advance. Local rows are range-partitioned and
    remote rows are replicated to those partitions, so the join output is never shuffled.
    """
    pickups = read_pickups(spark, data_dir, connection)

    def select_join_side(node: str, prefix: str) -> DataFrame:
        return _fragment(pickups, node).selectExpr(
            "collector_id",
            f"arrival_no AS {prefix}_arrival",
            f"collection_id AS {prefix}_id",
            f"waste_type AS {prefix}_waste",
            f"weight_kg AS {prefix}_weight",
        )

    # Encode the weight predicate in the join key to avoid generating pairs of two light pickups.
    local_match_key = when(col("local_weight") > local_above, "any").otherwise("heavy")
    remote_match_keys = array(
        lit("any"), when(col("remote_weight") > remote_above, "heavy")
    )
    local = select_join_side(LOCAL_NODE, "local").withColumn("partner", local_match_key)
    remote = select_join_side(REMOTE_NODE, "remote").withColumn(
        "partner", explode(remote_match_keys)
    )
    join_keys = ["collector_id", "partner"]
    sort_cols = ["collector_id", asc_nulls_last("local_id"), "local_arrival"]
    return (
        _range_partitioned_join(
            local.dropna(subset=join_keys), remote, join_keys, sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .select(
            "local_id",
            "remote_id",
            "collector_id",
            "local_waste",
            "remote_waste",
            "local_weight",
            "remote_weight",
        )
    )


def cross_fragment_pair_counts(
    spark: SparkSession,
    data_dir: Folders,
    *,
    local_above: Decimal = HEAVY_LOCAL_KG,
    remote_above: Decimal = HEAVY_REMOTE_KG,
) -> DataFrame:
    """Compute each collector's cross-node pair count from row counts, without running the join."""
    is_local = col("node") == LOCAL_NODE
    is_remote = col("node") == REMOTE_NODE
    weight = col("weight_kg")
    return (
        read_table(spark, data_dir, "collection_fragment")
        .filter("collector_id IS NOT NULL")
        .groupBy("collector_id")
        .agg(
            count_if(is_local).alias("local_rows"),
            count_if(is_remote).alias("remote_rows"),
            count_if(is_local & (weight > local_above)).alias("heavy_local"),
            count_if(is_remote & (weight > remote_above)).alias("heavy_remote"),
        )
        .withColumn(
            "pairs",
            expr(
                "heavy_local * remote_rows + (local_rows - heavy_local) * heavy_remote"
            ),
        )
    )


def _range_partitioned_join(
    local: DataFrame,
    remote: DataFrame,
    join_keys: list[str],
    sort_cols: list[str | Column],
) -> DataFrame:
    """Inner join on ``join_keys``, range-partitioned by the local side's ``sort_cols``."""
    num_partitions = get_shuffle_partitions(local.sparkSession)
    if fits_broadcast(remote):
        return local.repartitionByRange(num_partitions, *sort_cols).join(
            broadcast(remote), join_keys
        )
    local_blocks = ordered_blocks(local, sort_cols, num_partitions)
    replicated = expand(
        remote, local_blocks.select(*join_keys, BLOCK_COLUMN).distinct(), join_keys
    )
    replicated = replicated.repartitionById(num_partitions, BLOCK_COLUMN).hint("merge")
    return local_blocks.repartitionById(num_partitions, BLOCK_COLUMN).join(
        replicated, [BLOCK_COLUMN, *join_keys]
    )


def _fragment(pickups: DataFrame, node: str) -> DataFrame:
    return pickups.filter(col("node") == node)


def _sort_by_collection(pickups: DataFrame) -> DataFrame:
    return pickups.orderBy(asc_nulls_last("collection_id"), "arrival_no")


def _read_local_pickups_with_collector(
    spark: SparkSession, data_dir: Folders, condition: Column, collector_col: str
) -> DataFrame:
    pickup_cols = (
        "arrival_no",
        "collection_id",
        "collection_date",
        "weight_kg",
        "waste_type",
    )
    local = _fragment(read_table(spark, data_dir, "collection_fragment"), LOCAL_NODE)
    pickups = local.filter(condition).select("collector_id", *pickup_cols)
    collectors = read_table(spark, data_dir, "collector").selectExpr(
        "collector_id", "full_name AS collector_name", collector_col
    )
    return lookup(pickups, collectors, "collector_id").drop("collector_id")
