"""Apply weight updates to stored collections while enforcing the daily business limit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, when

from kerbflow.functions.measures import AMOUNT, TOTAL, from_hundredths, to_hundredths
from kerbflow.jobs.limits.rulebook import get_or_init_daily_limit
from kerbflow.jobs.limits.vehicle import SHIFT_KEY, compute_shift_totals
from kerbflow.jobs.views import get_change_requests
from kerbflow.operators.changes import first_per_key, last_per_key, update_from
from kerbflow.operators.guarded import apply_in_order
from kerbflow.operators.joins import lookup
from kerbflow.operators.ordering import with_group_prefix_sum
from kerbflow.sources.journal import (
    DecisionJournal,
    rollback_conflict_error,
    filter_new_rows,
    find_requests_to_reprocess,
)
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, get_or_seed_table, read_table
from kerbflow.sources.warehouse import Table, Warehouse

_REQUEST_COLUMNS = ("change_id", "collection_id", "weight")


def business_limit_update(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    rejudge: bool = False,
) -> DataFrame:
    """Apply weight updates in request order, enforcing the stored daily limit.

    An update is rejected as not_found, invalid or over_limit, whichever applies first, and then
    has no effect. It is over the limit if the resulting shift total would exceed the active rule's
    threshold, even when the update lowers that total. Later runs are incremental: they validate
    only new requests against the stored table. If a late-arriving request precedes processed
    requests of its shift, the run fails, or with ``rejudge`` rolls those back and reprocesses them
    under the current limit. Returns all decisions so far.
    """
    changes = read_table(spark, data_dir, "collection_change")
    warehouse = Warehouse(spark, output_dir)
    collections_table = get_or_seed_table(warehouse, data_dir, "waste_collection")
    outputs = {"refused_update": lambda df: df.filter("outcome <> 'applied'")}
    journal = DecisionJournal(warehouse, "update_decision", outputs, "change_id")
    _apply_pending_decisions(journal, collections_table)
    updates = filter_new_rows(
        journal.table, get_change_requests(changes, "UPDATE"), "change_id"
    )
    updates, collections, to_reprocess = (
        updates.select(*_REQUEST_COLUMNS, "op"),
        collections_table.read(),
        None,
    )
    if journal.table.exists():
        shifts = collections.select("collection_id", *SHIFT_KEY)
        incoming, processed = (
            lookup(df, shifts, "collection_id")
            for df in (updates, _read_matched_decisions(journal))
        )
        to_reprocess = find_requests_to_reprocess(
            incoming, processed, ["change_id"], SHIFT_KEY, rejudge=rejudge
        )
    if to_reprocess is not None:
        replay_updates = to_reprocess.selectExpr(*_REQUEST_COLUMNS, "'UPDATE' AS op")
        changes = updates = snapshot(updates.unionByName(replay_updates))
        collections = _roll_back_updates(collections, to_reprocess)
    journal.record(
        _validate_updates(
            updates, collections, get_or_init_daily_limit(warehouse, data_dir), changes
        ),
        to_reprocess,
    )
    _apply_pending_decisions(journal, collections_table)
    return journal.table.read().drop("weight", "weight_before")


def _validate_updates(
    updates: DataFrame, collections: DataFrame, daily_limit: Column, like: DataFrame
) -> DataFrame:
    existing = collections.select(
        "collection_id", *SHIFT_KEY, col("weight").alias("stored_weight")
    )
    joined = snapshot(lookup(updates, existing, "collection_id", "left", like=like))
    is_matched = col("stored_weight").isNotNull()
    replayed = apply_in_order(
        lookup(joined.filter(is_matched), compute_shift_totals(collections), SHIFT_KEY),
        SHIFT_KEY,
        order="change_id",
        item="collection_id",
        amount=col("weight"),
        stored=col("stored_weight"),
        room=daily_limit - col("stored_total"),
    )
    weight_delta = to_hundredths(col("gain"))
    other_collections_total = (
        col("stored_total") + from_hundredths(col("gained")) - col("amount_before")
    )
    attempted_total = when(
        col("effect") != "invalid", other_collections_total + col("weight")
    )
    decisions = with_group_prefix_sum(
        snapshot(replayed), SHIFT_KEY, "change_id", weight_delta, "gained"
    ).select(
        *_REQUEST_COLUMNS,
        col("effect").alias("outcome"),
        attempted_total.cast(TOTAL).alias("attempted_total"),
        col("amount_before").cast(AMOUNT).alias("weight_before"),
        (col("amount_before") + col("gain")).cast(AMOUNT).alias("weight_after"),
    )
    unmatched = joined.filter(~is_matched).select(
        *_REQUEST_COLUMNS, lit("not_found").alias("outcome")
    )
    decisions = decisions.replace("over_capacity", "over_limit", "outcome")
    return decisions.unionByName(unmatched, allowMissingColumns=True)


def _roll_back_updates(collections: DataFrame, to_reprocess: DataFrame) -> DataFrame:
    """Restore the weights that the collections had before the updates in ``to_reprocess``."""
    latest_weight = max_by("weight_after", "change_id").alias("latest")
    rollback_state = snapshot(
        first_per_key(to_reprocess, ["collection_id"], "change_id", latest_weight)
    )
    joined = lookup(
        collections, rollback_state.select("collection_id", "latest"), "collection_id"
    )
    if conflict := joined.filter("weight <> latest").first():
        raise rollback_conflict_error(
            "waste_collection", "collection_id", conflict.collection_id
        )
    original_weights = rollback_state.selectExpr(
        "collection_id", "weight_before AS weight"
    )
    return update_from(collections, original_weights, "collection_id")


def _apply_pending_decisions(
    journal: DecisionJournal, collections_table: Table
) -> None:
    """Write the weights from each decision batch not yet applied to the table."""
    applied_labels = set(collections_table.labels())
    for label in (
        label for label in journal.table.labels() if label not in applied_labels
    ):
        if label in journal.revisions.labels():
            applied_revisions = journal.revisions.read_part(label).filter(
                "outcome = 'applied'"
            )
            affected_ids = applied_revisions.select("collection_id").distinct()
            decisions = lookup(
                _read_matched_decisions(journal),
                affected_ids,
                "collection_id",
                "left_semi",
            )
        else:
            decisions = journal.table.read_part(label).filter("outcome = 'applied'")
        weight_history = decisions.selectExpr(
            "change_id", "collection_id", "weight_after AS weight"
        )
        latest_weights = last_per_key(
            weight_history, ["collection_id"], "change_id"
        ).drop("change_id")
        collections_table.replace(
            update_from(collections_table.read(), latest_weights, "collection_id"),
            label,
        )


def _read_matched_decisions(journal: DecisionJournal) -> DataFrame:
    return journal.table.read().filter("outcome <> 'not_found'")
