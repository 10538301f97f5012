"""Validate a small batch's primary and foreign keys against large tables using Bloom filters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, expr, least, lit, when

from kerbflow.jobs.changes.inserts import insert_into
from kerbflow.jobs.limits import outcomes
from kerbflow.jobs.views import get_change_requests
from kerbflow.operators.frames import count_rows_per_key, union_all
from kerbflow.operators.joins import with_match_flag
from kerbflow.rules import COLLECTION_COMPLETENESS_CHECK
from kerbflow.schemas import PARENT_TABLES, PRIMARY_KEYS, get_column_names
from kerbflow.sources.key_filters import DEFAULT_BITS_PER_KEY, KeyBloomFilters
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, get_or_seed_table, folder_list, read_table
from kerbflow.sources.warehouse import Warehouse, run_concurrently

_TARGET_TABLE = "waste_collection"
_SCREENED_TABLES = (_TARGET_TABLE, *PARENT_TABLES[_TARGET_TABLE])


def get_key_filters(
    warehouse: Warehouse,
    data_dir: Folders,
    table: str,
    bits_per_key: int = DEFAULT_BITS_PER_KEY,
) -> KeyBloomFilters:
    """Return primary key Bloom filters for a warehouse table, falling back to the input table."""
    table_df = read_table(
        warehouse.spark, [warehouse.folder, *folder_list(data_dir)], table
    )
    filter_table = warehouse.table(f"{table}_key_filter")
    return KeyBloomFilters(filter_table, table_df, PRIMARY_KEYS[table], bits_per_key)


def screened_collection_insert(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Append requested collections with a new id and valid foreign keys, avoiding a full scan.

    A request is rejected as invalid, unknown_reference or duplicate, whichever applies first. The
    earliest valid request for each id is kept, so retries are idempotent. The first run stores
    Bloom filters for the four tables' keys. Later runs read only the files that may contain a key
    from the batch. Weight limits are not checked. Returns the outcome of each request in this run.
    """
    changes = read_table(spark, data_dir, "collection_change")
    requests = flagged = snapshot(get_change_requests(changes, "INSERT"))
    warehouse = Warehouse(spark, output_dir)
    collections = get_or_seed_table(warehouse, data_dir, _TARGET_TABLE)

    def find_existing_keys(table: str) -> DataFrame:
        return get_key_filters(warehouse, data_dir, table).existing(requests)

    existing_ids, *parent_keys = run_concurrently(
        spark, [partial(find_existing_keys, table) for table in _SCREENED_TABLES]
    )
    for name, keys in zip(PARENT_TABLES[_TARGET_TABLE], parent_keys):
        flagged = with_match_flag(
            flagged, keys, PRIMARY_KEYS[name], f"has_{name}", like=requests
        )
    all_parents_exist = least(*(f"has_{name}" for name in PARENT_TABLES[_TARGET_TABLE]))
    rejection_reason = when(COLLECTION_COMPLETENESS_CHECK.broken, "invalid").when(
        ~all_parents_exist, "unknown_reference"
    )
    validated = snapshot(
        flagged.select(*requests.columns, rejection_reason.alias("outcome"))
    )
    duplicates_flagged = outcomes.reject_duplicates(
        validated, existing_ids, "collection_id", "change_id"
    )
    decisions = snapshot(duplicates_flagged.fillna({"outcome": outcomes.ACCEPTED}))
    insert_into(
        collections,
        outcomes.accepted(decisions).select(get_column_names(_TARGET_TABLE)),
    )
    return decisions.select("change_id", "collection_id", "outcome")


def key_filter_report(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    bits_per_key: int = DEFAULT_BITS_PER_KEY,
) -> DataFrame:
    """Report Bloom filter metrics for the ids in the change requests, to help size the filters.

    For each table, count the distinct keys that were probed, passed a filter and actually exist.
    The false positive rate is the fraction of absent keys that passed, or null if none are absent.
    ``bits_per_key`` applies only to files that have no filter yet.
    """
    changes = read_table(spark, data_dir, "collection_change")
    warehouse = Warehouse(spark, output_dir)

    def compute_metrics(table: str) -> DataFrame:
        primary_key = PRIMARY_KEYS[table]
        filters = get_key_filters(warehouse, data_dir, table, bits_per_key)
        possible_hits = filters.possible_hits(changes)
        stages = {
            "probed_keys": changes.dropna(subset=primary_key),
            "possible_hits": possible_hits,
            "stored_keys": filters.confirmed(possible_hits),
        }
        rate_expr = "try_divide(possible_hits - stored_keys, probed_keys - stored_keys)"
        counts = count_rows_per_key(stages, primary_key).agg(
            *(count_if(col(stage) > 0).alias(stage) for stage in stages)
        )
        return counts.select(
            lit(table).alias("table_name"),
            "*",
            expr(rate_expr).alias("false_positive_rate"),
            possible_hits.agg(count_distinct("file")).scalar().alias("files_read"),
            lit(filters.file_count).cast("bigint").alias("files"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(compute_metrics, table) for table in _SCREENED_TABLES]
        )
    )
