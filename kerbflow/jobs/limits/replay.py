"""Replay inserts, updates and deletes sequentially while enforcing vehicle capacity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    max_by,
    min_by,
    struct,
    when,
)

from kerbflow.jobs.limits.vehicle import (
    SHIFT_KEY,
    compute_shift_totals,
    with_load_and_capacity,
)
from kerbflow.jobs.views import get_change_requests
from kerbflow.operators.changes import merge
from kerbflow.operators.guarded import apply_in_order
from kerbflow.operators.joins import lookup
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_tables
from kerbflow.sources.warehouse import Warehouse

_DETAIL_COLUMNS = ("client_id", "type_id")


def guarded_change_replay(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Apply inserts, weight updates and deletes in request order, enforcing vehicle capacity.

    A collection keeps the collector and date it was stored or first requested with. An insert or
    update is rejected if its weight is not positive, or if the resulting daily total would exceed
    the capacity, even when the change lowers that total. Deletes free capacity. Rejected requests
    are written to ``refused_change``.
    """
    collections, changes, collectors = read_tables(
        spark, data_dir, "waste_collection", "collection_change", "collector"
    )
    changes = changes.filter("collection_id IS NOT NULL")
    initial_state = snapshot(_get_initial_state(changes, collections))
    state_with_capacity = with_load_and_capacity(
        initial_state, compute_shift_totals(collections), collectors, like=initial_state
    )
    requests = get_change_requests(changes, "INSERT", "UPDATE", "DELETE").select(
        "change_id", "op", "collection_id", *_DETAIL_COLUMNS, "weight"
    )
    replayed = snapshot(
        apply_in_order(
            lookup(requests, state_with_capacity, "collection_id", like=changes),
            SHIFT_KEY,
            order="change_id",
            item="collection_id",
            amount=col("weight"),
            stored=col("stored_weight"),
            room=col("vehicle_capacity") - col("stored_total"),
        )
    )
    rejected = replayed.filter("effect IN ('invalid', 'over_capacity')")
    final_state = _get_final_state(replayed.filter("effect = 'applied'"))
    stored_tables = Warehouse(spark, output_dir).replace_all(
        {
            "waste_collection": merge(
                collections, final_state, "collection_id", col("deleted")
            ),
            "refused_change": rejected.select(*requests.columns, *SHIFT_KEY, "effect"),
        }
    )
    return stored_tables["waste_collection"].select(
        "collection_id", *SHIFT_KEY, "weight"
    )


def _get_initial_state(changes: DataFrame, collections: DataFrame) -> DataFrame:
    """Return the shift and any stored values for each requested id that has a shift."""
    shift = struct(*SHIFT_KEY)
    is_insert_with_shift = expr(
        "op = 'INSERT' AND collector_id IS NOT NULL AND date_collected IS NOT NULL"
    )
    requested_shifts = changes.groupBy("collection_id").agg(
        min_by(shift, when(is_insert_with_shift, col("change_id"))).alias(
            "requested_shift"
        )
    )
    existing = collections.select(
        "collection_id",
        shift.alias("stored_shift"),
        struct(*_DETAIL_COLUMNS).alias("stored_details"),
        col("weight").alias("stored_weight"),
    )
    return (
        requested_shifts.join(existing, "collection_id", "left")
        .withColumn("shift", coalesce("stored_shift", "requested_shift"))
        .filter("shift IS NOT NULL")
        .select("collection_id", "shift.*", "stored_details", "stored_weight")
    )


def _get_final_state(applied_changes: DataFrame) -> DataFrame:
    """Return each changed collection's final state, with client and type from its last insert."""
    insert_change_id = when(col("op") == "INSERT", col("change_id"))
    details = coalesce(
        max_by(struct(*_DETAIL_COLUMNS), insert_change_id), first("stored_details")
    )
    return (
        applied_changes.groupBy("collection_id", *SHIFT_KEY)
        .agg(
            details.alias("details"),
            max_by("weight", "change_id").alias("weight"),
            max_by(col("op") == "DELETE", "change_id").alias("deleted"),
        )
        .select("*", "details.*")
    )
