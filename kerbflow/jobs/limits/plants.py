"""Plant capacity tracking. Each disposal deducts its collection's weight from the capacity.

Failed disposals also consume capacity, a collection disposed of twice is deducted twice, and
capacity is never restored.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from kerbflow.errors import ConfigurationError
from kerbflow.functions.measures import AMOUNT, TOTAL, or_zero, total
from kerbflow.jobs.limits import outcomes
from kerbflow.operators.changes import first_per_key
from kerbflow.operators.gate import admit_in_order
from kerbflow.operators.joins import lookup
from kerbflow.operators.pruning import prune_by_key_ranges
from kerbflow.rules import DISPOSAL_STATUSES
from kerbflow.schemas import get_column_names
from kerbflow.sources.journal import (
    DecisionJournal,
    filter_new_rows,
    find_requests_to_reprocess,
)
from kerbflow.sources.scratch import snapshot, temporary_snapshots
from kerbflow.sources.tables import Folders, read_tables, open_separate_warehouse
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming.feeds import split_by_range

# Remaining capacity must stay positive; this is the smallest positive value the column can store.
_MIN_CAPACITY = Decimal("0.01")
_DRAWDOWN_ORDER = ("date_processed", "disposal_id")


def charges(
    disposals: DataFrame, collections: DataFrame, *, like: DataFrame | None = None
) -> DataFrame:
    """Inner join disposals to collections to get the ``weight`` each deducts from its plant."""
    return lookup(
        disposals.select("disposal_id", "collection_id", "plant_id", "date_processed"),
        collections.select("collection_id", "weight"),
        "collection_id",
        like=like,
    )


def with_remaining_capacity(
    plants: DataFrame, disposal_weights: DataFrame
) -> DataFrame:
    """Add each plant's total ``charged_weight`` and resulting ``remaining_capacity``."""
    totals = disposal_weights.groupBy("plant_id").agg(
        total("weight").alias("charged_weight")
    )
    return (
        plants.join(totals, "plant_id", "left")
        .withColumn("charged_weight", or_zero("charged_weight"))
        .withColumn("remaining_capacity", expr("capacity - charged_weight").cast(TOTAL))
    )


def plant_capacity_remaining(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Deduct all disposals from plant capacities without enforcing limits, and write the result.

    ``processing_plant`` is written with the remaining capacities for downstream jobs. If any value
    overflows the declared decimal precision of 10, the column is widened to precision 20.
    """
    plants, disposals, collections = read_tables(
        spark, data_dir, "processing_plant", "disposal", "waste_collection"
    )
    capacities = with_remaining_capacity(plants, charges(disposals, collections))
    warehouse = open_separate_warehouse(spark, data_dir, output_dir)
    stored_capacities = warehouse.table("plant_capacity").replace(capacities)
    fits_precision = stored_capacities.filter(
        col("remaining_capacity").try_cast(AMOUNT).isNull()
    ).isEmpty()
    warehouse.table("processing_plant").replace(
        _to_plant_schema(stored_capacities, AMOUNT if fits_precision else TOTAL)
    )
    return stored_capacities.selectExpr(
        "plant_id",
        "capacity AS opening_capacity",
        "charged_weight",
        "remaining_capacity",
    )


def plant_daily_drawdown(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return usage, remaining capacity and an ``exhausted`` flag per plant and day."""
    plants, disposals, collections = read_tables(
        spark, data_dir, "processing_plant", "disposal", "waste_collection"
    )
    # The window runs over daily aggregates, so partitions stay small regardless of disposal volume.
    running_total = F.sum("daily_weight").over(
        Window.partitionBy("plant_id").orderBy("date_processed")
    )
    return (
        charges(disposals, collections)
        .groupBy("plant_id", "date_processed")
        .agg(count("*").alias("disposals"), total("weight").alias("daily_weight"))
        .join(plants.select("plant_id", "capacity"), "plant_id")
        .withColumn("remaining_capacity", (col("capacity") - running_total).cast(TOTAL))
        .withColumn("exhausted", col("remaining_capacity") <= 0)
        .drop("capacity")
    )


def disposal_intake(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    rejudge: bool = False,
) -> DataFrame:
    """Load each plant's disposals in date order, rejecting any that would exhaust its capacity.

    Rejection reasons, in order of precedence, are unknown_reference, invalid and plant_full.
    Rejected disposals consume no capacity, so a later, lighter one can still be accepted. Initial
    capacities come from the input plants. Subsequent runs validate only new disposals. If a late
    arrival precedes processed disposals for its plant, the run fails unless ``rejudge`` is set,
    which reprocesses them. Returns all decisions recorded so far.
    """
    plants, disposals, collections = read_tables(
        spark, data_dir, "processing_plant", "disposal", "waste_collection"
    )
    warehouse = open_separate_warehouse(spark, data_dir, output_dir)
    journal = _get_intake_journal(warehouse)
    _process_disposal_batch(
        journal, disposals, collections, plants, strict=strict, rejudge=rejudge
    )
    warehouse.table("processing_plant").replace(
        _deduct_accepted_weights(plants, journal.standing())
    )
    return journal.table.read().select(
        "disposal_id", "plant_id", "outcome", "remaining"
    )


def late_disposal_revisions(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    batches: int = 3,
) -> DataFrame:
    """Load disposals in batches by arrival order and report decisions revised by late data.

    IDs define arrival order, but capacity is deducted in date order, so a late arrival triggers
    reprocessing of its plant's later disposals. The final tables match those of a single
    ``disposal_intake`` run. Returns each revised disposal with its initial and final decisions.
    """
    if batches < 1:
        raise ConfigurationError("an intake needs at least one batch")
    plants, disposals, collections = read_tables(
        spark, data_dir, "processing_plant", "disposal", "waste_collection"
    )
    warehouse = open_separate_warehouse(spark, data_dir, output_dir)
    journal = _get_intake_journal(warehouse)
    for batch_df in split_by_range(disposals, "disposal_id", batches):
        with temporary_snapshots(spark):
            _process_disposal_batch(
                journal, batch_df, collections, plants, strict=False, rejudge=True
            )
    final_decisions = journal.table.read()
    warehouse.table("processing_plant").replace(
        _deduct_accepted_weights(plants, final_decisions)
    )
    initial_decisions = final_decisions.limit(0)
    if journal.revisions.exists():
        initial_decisions = first_per_key(
            journal.revisions.read().filter("withdrawn"), ["disposal_id"], "batch"
        )
    return initial_decisions.selectExpr(
        "disposal_id",
        "plant_id",
        "outcome AS first_outcome",
        "remaining AS first_remaining",
    ).join(final_decisions.select("disposal_id", "outcome", "remaining"), "disposal_id")


def _get_intake_journal(warehouse: Warehouse) -> DecisionJournal:
    outputs = {
        "disposal": lambda df: outcomes.accepted(df).select(
            get_column_names("disposal")
        ),
        "refused_disposal": outcomes.rejected,
    }
    return DecisionJournal(warehouse, "disposal_decision", outputs, "disposal_id")


def _process_disposal_batch(
    journal: DecisionJournal,
    disposals: DataFrame,
    collections: DataFrame,
    plants: DataFrame,
    *,
    strict: bool,
    rejudge: bool,
) -> None:
    """Validate new disposals, and reprocess any they precede using the recorded weights."""
    pending = filter_new_rows(journal.table, disposals, "disposal_id")
    to_reprocess = None
    weights = prune_by_key_ranges(collections, disposals, "collection_id").select(
        "collection_id", "weight"
    )
    enriched = lookup(pending, weights, "collection_id", "left", like=disposals)
    if journal.table.exists():
        pending = enriched = snapshot(enriched)
        processed = outcomes.weighed(journal.table.read())
        to_reprocess = find_requests_to_reprocess(
            pending, processed, _DRAWDOWN_ORDER, ["plant_id"], rejudge=rejudge
        )
        # Snapshot the capacities so their size is known and they can be broadcast if small enough.
        updated_plants = _deduct_accepted_weights(
            plants, journal.standing(to_reprocess)
        )
        plants = snapshot(updated_plants.select("plant_id", "capacity"))
    if to_reprocess is not None:
        pending = enriched = enriched.unionByName(to_reprocess.select(enriched.columns))
    decisions = _validate_disposals(enriched, plants, like=pending)
    journal.record(
        outcomes.require_all_accepted(decisions) if strict else decisions, to_reprocess
    )


def _deduct_accepted_weights(
    plants: DataFrame, decisions: DataFrame | None
) -> DataFrame:
    if decisions is None:
        return plants
    return _to_plant_schema(
        with_remaining_capacity(plants, outcomes.accepted(decisions))
    )


def _to_plant_schema(capacities: DataFrame, capacity_type: str = AMOUNT) -> DataFrame:
    remaining_capacity = col("remaining_capacity").cast(capacity_type)
    return capacities.withColumn("capacity", remaining_capacity).select(
        get_column_names("processing_plant")
    )


def _validate_disposals(
    disposals: DataFrame, plants: DataFrame, *, like: DataFrame
) -> DataFrame:
    disposals = lookup(
        disposals, plants.select("plant_id", "capacity"), "plant_id", "left", like=like
    )
    weight = col("weight")
    capacity = col("capacity")
    rejection_reason = when(
        weight.isNull() | capacity.isNull(), "unknown_reference"
    ).when(~col("status").isin(*DISPOSAL_STATUSES) | (weight <= 0), "invalid")
    with_totals = admit_in_order(
        disposals,
        ["plant_id"],
        _DRAWDOWN_ORDER,
        amount=when(rejection_reason.isNull(), weight),
        room=capacity - _MIN_CAPACITY,
        like=like,
    )
    available = capacity - col("accepted_before")
    limit_outcome = when(weight < available, outcomes.ACCEPTED).otherwise("plant_full")
    remaining = when(weight < available, available - weight).otherwise(available)
    return with_totals.select(
        *get_column_names("disposal"),
        "weight",
        coalesce(rejection_reason, limit_outcome).alias("outcome"),
        when(rejection_reason.isNull(), remaining).cast(AMOUNT).alias("remaining"),
    )
