"""Enforcement of the business limit on each collector's daily pickup weight across nodes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from kerbflow.functions.measures import AMOUNT, TOTAL, or_zero, total
from kerbflow.jobs.limits import outcomes
from kerbflow.jobs.limits.rulebook import get_or_init_daily_limit
from kerbflow.operators.gate import admit_in_order
from kerbflow.operators.joins import lookup
from kerbflow.sources.journal import (
    DecisionJournal,
    filter_new_rows,
    find_requests_to_reprocess,
)
from kerbflow.sources.tables import Folders, read_table, open_separate_warehouse
from kerbflow.sources.warehouse import Warehouse

COLLECTOR_DAY_KEY = ("collector_id", "collection_date")
ALERT_FUNCTION = "should_alert"


def compute_daily_totals(pickups: DataFrame) -> DataFrame:
    """Sum pickup weight per collector and day as ``stored_total``, excluding null keys."""
    keyed_pickups = pickups.dropna(subset=COLLECTOR_DAY_KEY)
    return keyed_pickups.groupBy(*COLLECTOR_DAY_KEY).agg(
        total("weight_kg").alias("stored_total")
    )


def with_attempted_daily_total(
    pickups: DataFrame,
    daily_totals: DataFrame | None,
    limit: Column,
    weight: Column,
    *,
    like: DataFrame,
) -> DataFrame:
    """Add ``attempted_total``: ``weight`` plus the collector's weight already accepted that day.

    ``daily_totals`` is the result of :func:`compute_daily_totals` for previously accepted pickups.
    A pickup with a null collector or date is evaluated independently. ``like`` is the base table
    used to detect skewed collector-day keys.
    """
    enriched, opening_total = pickups, lit(0)
    if daily_totals is not None:
        enriched = lookup(pickups, daily_totals, COLLECTOR_DAY_KEY, "left", like=like)
        opening_total = or_zero("stored_total")
    remaining_capacity = limit - opening_total
    attempted_total = opening_total + col("accepted_before") + weight
    return admit_in_order(
        enriched,
        COLLECTOR_DAY_KEY,
        ["arrival_no"],
        weight,
        remaining_capacity,
        like=like,
    ).select(*pickups.columns, attempted_total.cast(TOTAL).alias("attempted_total"))


def business_limit_load(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    rejudge: bool = False,
) -> DataFrame:
    """Load pickups from all nodes in arrival order, enforcing the daily limit per collector.

    Each pickup is accepted or rejected as invalid, duplicate or over the limit. Rejected pickups
    do not count towards the total, so a later, lighter one can still be accepted. Subsequent runs
    validate only new arrivals against the stored state. If a late arrival precedes processed
    pickups with the same ID or collector-day key, the run fails unless ``rejudge`` is set, which
    reprocesses them under the current limit. With ``strict``, any rejection fails the run and no
    pickups are written. Returns all decisions recorded so far.
    """
    pickups = read_table(spark, data_dir, "collection_fragment")
    warehouse = open_separate_warehouse(spark, data_dir, output_dir)
    outputs = {
        "collection_fragment": lambda df: outcomes.accepted(df).select(pickups.columns),
        "refused_pickup": outcomes.rejected,
    }
    journal = DecisionJournal(warehouse, "pickup_decision", outputs, "arrival_no")
    pending = filter_new_rows(journal.table, pickups, "arrival_no")
    to_reprocess = None
    if journal.table.exists():
        processed = outcomes.weighed(journal.table.read())
        group_keys = (["collection_id"], COLLECTOR_DAY_KEY)
        to_reprocess = find_requests_to_reprocess(
            pending, processed, ["arrival_no"], *group_keys, rejudge=rejudge
        )
    if to_reprocess is not None:
        pending = pending.unionByName(to_reprocess.select(pending.columns))
    decisions = _validate_pickups(
        pending,
        journal.standing(to_reprocess),
        get_or_init_daily_limit(warehouse, data_dir),
    )
    journal.record(
        outcomes.require_all_accepted(decisions) if strict else decisions, to_reprocess
    )
    return journal.table.read().select(
        "arrival_no", "collection_id", "outcome", "attempted_total"
    )


def _validate_pickups(
    pickups: DataFrame, prior_decisions: DataFrame | None, limit: Column
) -> DataFrame:
    existing = daily_totals = None
    if prior_decisions is not None:
        existing = outcomes.weighed(prior_decisions)
        daily_totals = compute_daily_totals(outcomes.accepted(prior_decisions))
    rejection_reason = when(expr("collection_id IS NULL OR weight_kg <= 0"), "invalid")
    prevalidated = outcomes.reject_duplicates(
        pickups.withColumn("outcome", rejection_reason),
        existing,
        "collection_id",
        "arrival_no",
    )
    pending_weight = when(col("outcome").isNull(), col("weight_kg"))
    limit_outcome = when(col("attempted_total") > limit, "over_limit").otherwise(
        outcomes.ACCEPTED
    )
    with_totals = with_attempted_daily_total(
        prevalidated, daily_totals, limit, pending_weight, like=pickups
    )
    return with_totals.withColumn("outcome", coalesce("outcome", limit_outcome))


def should_alert(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Flag each scheduled pickup that would put its collector over the daily limit.

    Each is evaluated independently against the daily total of pickups not in SCHEDULED status. The
    limit comes from the rule table in ``output_dir`` or the input. Also registers the same check as
    a SQL function.
    """
    pickups = read_table(spark, data_dir, "collection_fragment")
    warehouse = Warehouse(spark, output_dir)
    limit = get_or_init_daily_limit(warehouse, data_dir)
    is_scheduled = col("status").eqNullSafe("SCHEDULED")
    daily_totals = compute_daily_totals(pickups.filter(~is_scheduled))
    register_alert_function(daily_totals, limit)
    candidates = pickups.filter(is_scheduled).select(
        "arrival_no", *COLLECTOR_DAY_KEY, "weight_kg"
    )
    stored_total = or_zero("stored_total")
    alerts = lookup(candidates, daily_totals, COLLECTOR_DAY_KEY, "left").select(
        "arrival_no",
        stored_total.alias("stored_total"),
        when(stored_total + col("weight_kg") > limit, 1).otherwise(0).alias("alert"),
    )
    return warehouse.table("pickup_alert").replace(alerts)


def register_alert_function(daily_totals: DataFrame, limit: Column) -> None:
    """Register the SQL function ``should_alert(collector, day, weight)`` over ``daily_totals``."""
    spark = daily_totals.sparkSession
    daily_totals.createOrReplaceTempView("alert_day_totals")
    spark.range(1).select(limit.alias("threshold")).createOrReplaceTempView(
        "alert_limit"
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {ALERT_FUNCTION}(
            for_collector bigint, on_day date, planned {AMOUNT}) RETURNS int
        RETURN if(
            planned + coalesce((
                SELECT sum(stored_total) FROM alert_day_totals
                WHERE collector_id = for_collector AND collection_date = on_day), 0)
            > (SELECT max(threshold) FROM alert_limit), 1, 0)
        """)
