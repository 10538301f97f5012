"""Reconciliation jobs for table completeness and cross-table consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, when

from kerbflow.errors import verify
from kerbflow.functions.measures import or_zero
from kerbflow.jobs.views import NODE_DISPOSALS_TABLE, read_node_disposals
from kerbflow.operators.changes import delete_keys
from kerbflow.operators.frames import row_counts, count_rows_per_key, tagged_union
from kerbflow.schemas import PRIMARY_KEYS
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_table, read_tables
from kerbflow.sources.warehouse import Warehouse

BUSINESS_TABLES = (
    *PRIMARY_KEYS,
    "collection_change",
    "collection_fragment",
    "disposal_log",
    "category_hier",
    "material_triple",
)


def table_census(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each business table's row count and a grand total, to verify an installation."""
    tables = dict(zip(BUSINESS_TABLES, read_tables(spark, data_dir, *BUSINESS_TABLES)))
    return (
        row_counts(tables, "table_name")
        .rollup("table_name")
        .agg(F.sum("row_count").alias("row_count"))
        .fillna({"table_name": "TOTAL"})
    )


def disposal_matching(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarise the join cardinality of collections and disposals, with orphan counts for both."""
    collections, disposals = read_tables(
        spark, data_dir, "waste_collection", "disposal"
    )
    has_collection = col("stored") > 0
    disposal_count = col("disposed")
    return count_rows_per_key(
        {"stored": collections, "disposed": disposals}, "collection_id"
    ).agg(
        or_zero(F.sum(when(has_collection, disposal_count))).alias("matched_pairs"),
        or_zero(F.sum(when(~has_collection, disposal_count))).alias(
            "disposals_without_collection"
        ),
        count_if(has_collection & (disposal_count == 0)).alias(
            "collections_without_disposal"
        ),
        count_if(has_collection & (disposal_count == 1)).alias("collections_with_one"),
        count_if(has_collection & (disposal_count > 1)).alias(
            "collections_with_several"
        ),
    )


def orphan_counts(
    spark: SparkSession, data_dir: Folders, *, above_id: int | None = None
) -> DataFrame:
    """Count matched pairs and orphans in the nodes' paired writes, without modifying any data.

    A pickup with two disposals counts as two pairs. ``above_id`` limits the check to
    collection ids greater than a known good id.
    """
    pickups = read_table(spark, data_dir, "collection_fragment")
    disposals = read_node_disposals(spark, data_dir)
    key = col("collection_id")
    pickup_count = col("sent")
    disposal_count = col("disposed")
    return (
        count_rows_per_key({"sent": pickups, "disposed": disposals}, "collection_id")
        .filter(key.isNotNull() if above_id is None else key > above_id)
        .agg(
            or_zero(F.sum(pickup_count * disposal_count)).alias("matched_pairs"),
            or_zero(F.sum(when(disposal_count == 0, pickup_count))).alias(
                "orphaned_collections"
            ),
            or_zero(F.sum(when(pickup_count == 0, disposal_count))).alias(
                "orphaned_disposals"
            ),
        )
    )


def orphan_recovery(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Remove the orphaned rows that interrupted paired writes left on the nodes.

    Rows with a null collection id are not orphans and are kept. The cleaned tables are written
    to ``collection_fragment`` and ``node_disposal``, then read back and verified.
    """
    pickups = read_table(spark, data_dir, "collection_fragment")
    before = {
        "collection": pickups,
        "disposal": snapshot(read_node_disposals(spark, data_dir)),
    }
    orphaned_ids = snapshot(_find_orphaned_ids(before))
    cleaned_dfs = (
        delete_keys(df, orphaned_ids, "collection_id").remaining
        for df in before.values()
    )
    stored_tables = Warehouse(spark, output_dir).replace_all(
        dict(zip(("collection_fragment", NODE_DISPOSALS_TABLE), cleaned_dfs))
    )
    after = dict(zip(before, stored_tables.values()))
    verify(_find_orphaned_ids(after).isEmpty(), "the cleaned tables still hold orphans")
    counts = {
        "rows_before": row_counts(before, "side"),
        "rows_after": row_counts(after, "side"),
    }
    return (
        tagged_union(counts, "moment")
        .groupBy("side")
        .pivot("moment", list(counts))
        .sum("row_count")
        .selectExpr(
            "side", "rows_before", "rows_before - rows_after AS orphans", "rows_after"
        )
    )


def _find_orphaned_ids(tables: dict[str, DataFrame]) -> DataFrame:
    is_orphan = col("collection_id").isNotNull() & (least(*tables) == 0)
    return (
        count_rows_per_key(tables, "collection_id")
        .filter(is_orphan)
        .select("collection_id")
    )
