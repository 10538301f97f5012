"""Enforce vehicle capacity: the maximum weight a collector may collect per day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, least, struct, when

from kerbflow.errors import ConstraintViolationError
from kerbflow.functions.measures import TOTAL, or_zero, total, is_within_limit
from kerbflow.jobs.limits import outcomes
from kerbflow.jobs.limits.rulebook import read_daily_limit
from kerbflow.jobs.views import get_change_requests
from kerbflow.operators.changes import prepare_inserts
from kerbflow.operators.gate import admit_in_order
from kerbflow.operators.joins import lookup, with_match_flag
from kerbflow.rules import COLLECTION_COMPLETENESS_CHECK
from kerbflow.schemas import PARENT_TABLES, PRIMARY_KEYS, get_column_names
from kerbflow.sources.journal import (
    DecisionJournal,
    filter_new_rows,
    find_requests_to_reprocess,
    without,
)
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import (
    Folders,
    get_or_seed_table,
    folder_list,
    read_table,
    read_tables,
    open_separate_warehouse,
)

# A shift is one collector's work on one day.
SHIFT_KEY = ("collector_id", "date_collected")


def compute_shift_totals(collections: DataFrame) -> DataFrame:
    """Sum collection weights per shift as ``stored_total``."""
    return collections.groupBy(*SHIFT_KEY).agg(total("weight").alias("stored_total"))


def with_load_and_capacity(
    requests: DataFrame,
    shift_totals: DataFrame,
    collectors: DataFrame,
    *,
    like: DataFrame,
) -> DataFrame:
    """Add the shift's ``stored_total`` (0 if missing) and ``vehicle_capacity`` (null if missing).

    ``like`` is the source table of the requests, used to detect skewed join keys.
    """
    capacities = collectors.select("collector_id", "vehicle_capacity")
    with_totals = lookup(requests, shift_totals, SHIFT_KEY, "left", like=like).fillna(
        {"stored_total": 0}
    )
    return lookup(with_totals, capacities, "collector_id", "left", like=like)


def with_attempted_shift_total(
    requests: DataFrame, weight: Column, *, like: DataFrame
) -> DataFrame:
    """Add ``attempted_total``: ``weight`` plus the shift's stored and previously accepted weight.

    ``requests`` must be the output of :func:`with_load_and_capacity`.
    """
    remaining_capacity = col("vehicle_capacity") - col("stored_total")
    attempted_total = col("stored_total") + col("accepted_before") + weight
    return admit_in_order(
        requests, SHIFT_KEY, ["change_id"], weight, remaining_capacity, like=like
    ).select(*requests.columns, attempted_total.cast(TOTAL).alias("attempted_total"))


def collection_intake(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    rejudge: bool = False,
) -> DataFrame:
    """Insert new collections in request order, enforcing key constraints and vehicle capacity.

    A request is rejected as invalid, unknown_reference, duplicate or over_capacity, whichever
    applies first. A rejected request uses no capacity, so a later, lighter one can be accepted.
    Later runs are incremental: they validate only new requests against the stored data. If a
    late-arriving request precedes processed requests with the same id or shift, the run fails, or
    with ``rejudge`` reprocesses those. With ``strict``, any rejection fails the run and nothing is
    written. Returns all decisions so far.
    """
    changes = read_table(spark, data_dir, "collection_change")
    warehouse = open_separate_warehouse(spark, data_dir, output_dir)
    columns = get_column_names("waste_collection")

    def prepare_accepted_inserts(decisions: DataFrame) -> DataFrame:
        existing = warehouse.table("waste_collection").read()
        return prepare_inserts(
            outcomes.accepted(decisions).select(columns), existing.schema
        )

    outputs = {
        "waste_collection": prepare_accepted_inserts,
        "refused_collection": outcomes.rejected,
    }
    journal = DecisionJournal(warehouse, "collection_decision", outputs, "change_id")
    inserts = filter_new_rows(
        journal.table, get_change_requests(changes, "INSERT"), "change_id"
    )
    folders = [warehouse.folder, *folder_list(data_dir)]
    to_reprocess = None
    if journal.table.exists():
        processed = outcomes.weighed(journal.table.read())
        group_keys = (["collection_id"], SHIFT_KEY)
        to_reprocess = find_requests_to_reprocess(
            inserts, processed, ["change_id"], *group_keys, rejudge=rejudge
        )
    decisions = _validate_inserts(spark, folders, inserts, journal, to_reprocess)
    if to_reprocess is not None and warehouse.table("disposal").exists():
        decisions = snapshot(decisions)
        _require_no_orphans(to_reprocess, decisions, warehouse.table("disposal").read())
    if strict:
        decisions = outcomes.require_all_accepted(decisions)
    get_or_seed_table(warehouse, data_dir, "waste_collection")
    journal.record(decisions, to_reprocess)
    return journal.table.read().select(
        "change_id", "collection_id", "outcome", "attempted_total"
    )


def _require_no_orphans(
    to_reprocess: DataFrame, decisions: DataFrame, disposals: DataFrame
) -> None:
    newly_rejected = without(
        outcomes.accepted(to_reprocess), outcomes.accepted(decisions), "collection_id"
    )
    if orphan := lookup(
        disposals, newly_rejected.select("collection_id"), "collection_id"
    ).first():
        raise ConstraintViolationError(
            f"collection_id {orphan.collection_id} would now be refused, but disposal "
            f"{orphan.disposal_id} refers to it"
        )


def _validate_inserts(
    spark: SparkSession,
    folders: Folders,
    inserts: DataFrame,
    journal: DecisionJournal,
    to_reprocess: DataFrame | None,
) -> DataFrame:
    changes, collections, collectors = read_tables(
        spark, folders, "collection_change", "waste_collection", "collector"
    )
    if to_reprocess is not None:
        changes = inserts = snapshot(
            inserts.unionByName(to_reprocess.select(inserts.columns))
        )
        collections = without(
            collections, outcomes.accepted(to_reprocess), "collection_id"
        )
    parent_names = PARENT_TABLES["waste_collection"]
    flagged = inserts
    for name, parent in zip(parent_names, read_tables(spark, folders, *parent_names)):
        flagged = with_match_flag(
            flagged, parent, PRIMARY_KEYS[name], f"has_{name}", like=changes
        )
    has_all_parents = least(*(f"has_{name}" for name in parent_names))
    rejection_reason = when(COLLECTION_COMPLETENESS_CHECK.broken, "invalid").when(
        ~has_all_parents, "unknown_reference"
    )
    validated = snapshot(
        flagged.select(*inserts.columns, rejection_reason.alias("outcome"))
    )

    seen_ids = collections.select("collection_id")
    if (prior_decisions := journal.standing(to_reprocess)) is not None:
        seen_ids = seen_ids.union(
            outcomes.weighed(prior_decisions).select("collection_id")
        )
    duplicates_flagged = outcomes.reject_duplicates(
        validated, seen_ids, "collection_id", "change_id"
    )
    with_totals = with_attempted_shift_total(
        with_load_and_capacity(
            duplicates_flagged,
            compute_shift_totals(collections),
            collectors,
            like=validated,
        ),
        when(col("outcome").isNull(), col("weight")),
        like=validated,
    )
    exceeds_capacity = col("attempted_total") > col("vehicle_capacity")
    capacity_outcome = when(exceeds_capacity, "over_capacity").otherwise(
        outcomes.ACCEPTED
    )
    return with_totals.select(
        *inserts.columns,
        coalesce("outcome", capacity_outcome).alias("outcome"),
        "attempted_total",
    )


def limit_update_gate(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check each requested update independently against vehicle capacity and the daily limit.

    The updated collection's old weight is excluded from its shift total. A second capacity check
    includes it, treating every update as an additional load. The daily limit comes from the first
    input folder with a rule table, falling back to the default.
    """
    changes, collections, collectors = read_tables(
        spark, data_dir, "collection_change", "waste_collection", "collector"
    )
    updates = get_change_requests(changes, "UPDATE").select(
        "change_id", "collection_id", *SHIFT_KEY, "weight"
    )
    old_rows = collections.select(
        "collection_id",
        struct(*SHIFT_KEY).alias("old_shift"),
        col("weight").alias("old_weight"),
    )
    requests = with_load_and_capacity(
        lookup(updates, old_rows, "collection_id", like=changes),
        compute_shift_totals(collections),
        collectors,
        like=changes,
    )
    total_including_old = col("stored_total") + col("weight")
    replaced_weight = when(struct(*SHIFT_KEY) == col("old_shift"), col("old_weight"))
    attempted_total = total_including_old - or_zero(replaced_weight)
    capacity = col("vehicle_capacity")
    return requests.select(
        "change_id",
        "collection_id",
        attempted_total.cast(TOTAL).alias("attempted_total"),
        is_within_limit(attempted_total, capacity).alias("within_vehicle"),
        is_within_limit(total_including_old, capacity).alias(
            "within_vehicle_counting_old"
        ),
        is_within_limit(attempted_total, read_daily_limit(spark, data_dir)).alias(
            "within_daily_limit"
        ),
    )


def vehicle_overload_days(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find the days on which stored collections already exceed the vehicle's capacity."""
    collections, collectors = read_tables(
        spark, data_dir, "waste_collection", "collector"
    )
    return (
        collections.groupBy(*SHIFT_KEY)
        .agg(count("*").alias("collection_count"), total("weight").alias("daily_total"))
        .join(collectors.select("collector_id", "vehicle_capacity"), "collector_id")
        .filter("daily_total > vehicle_capacity")
        .withColumn("excess", expr("daily_total - vehicle_capacity").cast(TOTAL))
    )
