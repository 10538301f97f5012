"""Streaming enforcement of daily weight limits.

Rows are evaluated in sequence order within a micro-batch, and in arrival order across batches. Each
micro-batch uses the same limit check as the batch jobs, starting from the stored daily totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from kerbflow.functions.measures import total, is_within_limit
from kerbflow.jobs.limits.business import (
    COLLECTOR_DAY_KEY,
    compute_daily_totals,
    with_attempted_daily_total,
)
from kerbflow.jobs.limits.rulebook import get_or_init_daily_limit
from kerbflow.jobs.limits.vehicle import (
    SHIFT_KEY,
    compute_shift_totals,
    with_attempted_shift_total,
    with_load_and_capacity,
)
from kerbflow.jobs.views import get_change_requests
from kerbflow.operators.constraints import Check, not_null, quarantine
from kerbflow.sources.incremental import IncrementalTable
from kerbflow.sources.journal import filter_new_rows
from kerbflow.sources.tables import Folders, read_table, read_tables
from kerbflow.sources.warehouse import Table, Warehouse, run_concurrently
from kerbflow.streaming.feeds import (
    DEFAULT_BATCHES,
    Inbox,
    split_by_range,
    pin_static_tables,
    replay,
)
from kerbflow.streaming.sinks import for_each_batch

_VEHICLE_JOB = "vehicle_gate"
_BUSINESS_JOB = "business_gate"

_VALID_REQUEST_CHECKS = (
    not_null("collector_id"),
    not_null("date_collected"),
    Check("chk_weight_positive", "(weight > 0) IS TRUE"),
)
_VALID_PICKUP_CHECKS = (Check("chk_weight_positive", "weight_kg > 0"),)


def daily_loads_table(
    table: Table, collector_day_key: Sequence[str]
) -> IncrementalTable:
    """Return the incremental table of accepted weight (``stored_total``) per day and collector."""
    keys = collector_day_key[::-1]
    total_col = total("stored_total").alias("stored_total")
    return IncrementalTable(table, keys, lambda df: df.groupBy(*keys).agg(total_col))


def vehicle_gate_writer(
    changes: DataFrame,
    collections: DataFrame,
    collectors: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Build a writer that checks each incoming insert against its vehicle's capacity.

    Daily loads are initialised from ``collections``. Decisions are written to
    ``vehicle_gate_decision``, and inserts without a collector, a date or a positive weight to
    ``vehicle_gate_quarantine``. Duplicate requests are ignored.
    """
    decisions = IncrementalTable(
        warehouse.table("vehicle_gate_decision"), ["change_id"]
    )
    quarantine_table = IncrementalTable(
        warehouse.table("vehicle_gate_quarantine"), ["change_id"]
    )
    loads = daily_loads_table(warehouse.table("vehicle_gate_loads"), SHIFT_KEY)
    loads.open_with(compute_shift_totals(collections))

    def enforce_limit(batch: DataFrame, requests: DataFrame, batch_id: int) -> None:
        requests = filter_new_rows(decisions.table, requests, "change_id")
        enriched = with_load_and_capacity(
            requests, loads.rows_for(batch), collectors, like=batch
        )
        evaluated = with_attempted_shift_total(
            enriched, col("weight"), like=batch
        ).withColumn(
            "accepted", is_within_limit(col("attempted_total"), col("vehicle_capacity"))
        )
        stored = decisions.add(evaluated.drop("stored_total"), batch_id)
        loads.add(compute_shift_totals(stored.filter("accepted")), batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        valid_requests, invalid_requests = quarantine(
            get_change_requests(batch, "INSERT"), _VALID_REQUEST_CHECKS
        )
        invalid_requests = filter_new_rows(
            quarantine_table.table, invalid_requests, "change_id"
        )
        steps = (
            lambda: enforce_limit(batch, valid_requests, batch_id),
            lambda: quarantine_table.add(invalid_requests, batch_id),
        )
        run_concurrently(warehouse.spark, steps)

    return for_each_batch(changes, warehouse, _VEHICLE_JOB, process_batch)


def stream_vehicle_capacity_gate(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Accept or reject each incoming collection based on its vehicle's daily capacity."""
    changes, collections, collectors = read_tables(
        spark, data_dir, "collection_change", "waste_collection", "collector"
    )
    warehouse = Warehouse(spark, output_dir)
    pin_static_tables(
        warehouse, _VEHICLE_JOB, waste_collection=collections, collector=collectors
    )
    inbox = Inbox(warehouse, _VEHICLE_JOB, "collection_change")
    changes = inbox.undelivered(changes, "change_id", ordered=True)
    writer = vehicle_gate_writer(inbox.stream(), collections, collectors, warehouse)
    replay(writer, {inbox: split_by_range(changes, "change_id", batches)})
    decisions = warehouse.table("vehicle_gate_decision").read()
    return decisions.select(
        "change_id", "attempted_total", "vehicle_capacity", "accepted"
    )


def business_gate_writer(
    pickups: DataFrame, warehouse: Warehouse, rule_folders: Folders = ()
) -> DataStreamWriter:
    """Build a writer that checks each pickup against the daily limit active when its batch runs.

    Decisions are written to ``business_gate_decision``, and pickups with a non-positive weight to
    ``business_gate_quarantine``. The rule is looked up in the warehouse, then in ``rule_folders``.
    """
    decisions = IncrementalTable(
        warehouse.table("business_gate_decision"), ["arrival_no"]
    )
    quarantine_table = IncrementalTable(
        warehouse.table("business_gate_quarantine"), ["arrival_no"]
    )
    loads = daily_loads_table(warehouse.table("business_gate_loads"), COLLECTOR_DAY_KEY)

    def enforce_limit(valid_pickups: DataFrame, batch_id: int) -> None:
        limit = get_or_init_daily_limit(warehouse, rule_folders)
        prior_totals = loads.rows_for(valid_pickups)
        with_totals = with_attempted_daily_total(
            valid_pickups, prior_totals, limit, col("weight_kg"), like=valid_pickups
        )
        evaluated = with_totals.withColumn(
            "accepted", is_within_limit(col("attempted_total"), limit)
        )
        stored = decisions.add(evaluated, batch_id)
        loads.add(compute_daily_totals(stored.filter("accepted")), batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        valid_pickups, invalid_pickups = quarantine(batch, _VALID_PICKUP_CHECKS)
        steps = (
            lambda: enforce_limit(valid_pickups, batch_id),
            lambda: quarantine_table.add(invalid_pickups, batch_id),
        )
        run_concurrently(warehouse.spark, steps)

    return for_each_batch(pickups, warehouse, _BUSINESS_JOB, process_batch)


def stream_business_limit_gate(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Enforce the daily weight limit per collector on incoming pickups, including resent ones."""
    pickups = read_table(spark, data_dir, "collection_fragment")
    warehouse = Warehouse(spark, output_dir)
    inbox = Inbox(warehouse, _BUSINESS_JOB, "collection_fragment")
    pickups = inbox.undelivered(pickups, "arrival_no", ordered=True)
    writer = business_gate_writer(inbox.stream(), warehouse, data_dir)
    replay(writer, {inbox: split_by_range(pickups, "arrival_no", batches)})
    decisions = warehouse.table("business_gate_decision").read()
    return decisions.select(
        "arrival_no", *COLLECTOR_DAY_KEY, "attempted_total", "accepted"
    )
