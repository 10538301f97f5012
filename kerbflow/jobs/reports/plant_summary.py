"""Incremental view maintenance for the per-plant processing summary.

Changes are signed deltas, in which an update retracts the old row and inserts the new one.
Every measure is a sum or a ratio of two sums, so the summary's delta is

    disposal deltas x old collections  +  new disposals x collection deltas.

Both joins read only the stored rows for the changed keys, and only the affected plants are
rewritten. To support this, the summary stores the few columns it needs sorted by each lookup key.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from kerbflow.errors import ConstraintViolationError, MissingTableError
from kerbflow.functions.measures import AMOUNT, TOTAL, or_zero
from kerbflow.jobs.reports.core import STATUS_COLUMNS
from kerbflow.operators.changes import conform_to_schema, last_per_key
from kerbflow.operators.frames import union_all, union_allow_missing_columns
from kerbflow.operators.joins import lookup
from kerbflow.rules import PERIOD_END
from kerbflow.sources.incremental import (
    IncrementalTable,
    SignedTable,
    batch_label,
    netted,
    with_sign,
)
from kerbflow.sources.pins import pin_inputs
from kerbflow.sources.scratch import snapshot, temporary_snapshots
from kerbflow.sources.tables import Folders, read_tables
from kerbflow.sources.warehouse import Warehouse, run_concurrently

CURRENT_SUMMARY_VIEW = "current_plant_summary"

_COLLECTION_COLUMNS = ("collection_id", "weight")
_DISPOSAL_COLUMNS = ("disposal_id", "collection_id", "plant_id", "status")
_MEASURE_TYPES = {
    "listed": "bigint",
    "records": "bigint",
    "weighed": "bigint",
    "processed": TOTAL,
    **dict.fromkeys(STATUS_COLUMNS, "bigint"),
}


class RowChanges(NamedTuple):
    """A table's rows to upsert (one per key) and keys to delete. Deletes are applied first."""

    upserted: DataFrame | None = None
    deleted: DataFrame | None = None


class PlantSummary:
    """The materialised plant summary. An interrupted refresh is completed by the next one."""

    def __init__(self, warehouse: Warehouse):
        def get_signed_table(name: str, key: str) -> SignedTable:
            return SignedTable(warehouse.table(f"plant_summary_{name}"), [key])

        self._plants = get_signed_table("plant", "plant_id")
        self.collections = get_signed_table("collection", "collection_id")
        self.disposals = get_signed_table("disposal", "disposal_id")
        self._disposals_by_collection = get_signed_table("link", "collection_id")
        self._sums = IncrementalTable(warehouse.table("plant_summary"), ["plant_id"])
        self._journal = warehouse.table("plant_summary_change")
        self._spark = warehouse.spark

    def open_with(
        self, plants: DataFrame, collections: DataFrame, disposals: DataFrame
    ) -> None:
        """Build the initial summary (state 0) if it does not exist yet."""
        if self._sums.table.exists():
            return
        weights = collections.select(*_COLLECTION_COLUMNS)
        signed_disposals = with_sign(disposals.select(*_DISPOSAL_COLUMNS), 1)
        signed_plants = with_sign(plants.select("plant_id"), 1)
        initial_rows = {
            self._plants: signed_plants,
            self.collections: with_sign(weights, 1),
            self.disposals: signed_disposals,
            self._disposals_by_collection: signed_disposals,
        }
        run_concurrently(
            self._spark, [partial(t.open_with, df) for t, df in initial_rows.items()]
        )
        sums = _sum_by_plant(
            _compute_disposal_deltas(signed_disposals, weights),
            _compute_plant_deltas(signed_plants),
        )
        self._sums.open_with(sums.withColumn("state_no", lit(0)))
        self._catch_up()

    def refresh(
        self,
        label: str,
        collections: RowChanges = RowChanges(),
        disposals: RowChanges = RowChanges(),
        plants: RowChanges = RowChanges(),
    ) -> int:
        """Apply a change batch and return the resulting state number. Idempotent per ``label``.

        Deleting a stored collection cascades to its stored disposals. Disposals for an unknown
        plant are still aggregated, and appear in the summary once the plant is added.
        """
        if not self._sums.table.exists():
            raise MissingTableError(
                f"there is no summary to refresh in {self._sums.table.path}"
            )
        labels = self._journal.labels()
        self._catch_up()
        if label in labels:
            return labels.index(label) + 1
        with temporary_snapshots(self._spark):
            journal_entry = self._effects(collections, disposals, plants)
            self._journal.append(
                journal_entry.withColumn("state_no", lit(len(labels) + 1)), label
            )
        self._catch_up()
        return len(labels) + 1

    def read(self, state_no: int | None = None) -> DataFrame:
        """Return each plant's measures as of ``state_no``, or the latest state by default."""
        df = self._sums.read()
        if state_no is not None:
            df = df.filter(col("state_no") <= state_no)
        average = F.round(try_divide("processed", "weighed"), 2).cast(AMOUNT)
        latest_df = last_per_key(df, ["plant_id"], "state_no")
        return latest_df.filter("listed > 0").select(
            "plant_id",
            col("records").alias("total_processed_records"),
            when(col("weighed") > 0, col("processed")).alias("total_waste_processed"),
            average.alias("average_waste_per_process"),
            *STATUS_COLUMNS,
        )

    def _effects(
        self, collections: RowChanges, disposals: RowChanges, plants: RowChanges
    ) -> DataFrame:
        """Return each table's signed deltas and the updated sums, tagged by ``target``."""
        cascade_deletes = None
        if collections.deleted is not None:
            deleted_collections = snapshot(
                self.collections.rows_for(collections.deleted)
            )
            cascade_deletes = self._disposals_by_collection.rows_for(
                deleted_collections
            )
        signed_weights = _compute_signed_deltas(
            self.collections, "collection_id", collections
        )
        signed_disposals = _compute_signed_deltas(
            self.disposals, "disposal_id", disposals, cascade_deletes
        )
        old_weights, old_disposals = run_concurrently(
            self._spark,
            [
                lambda: snapshot(
                    self.collections.rows_for(signed_disposals).drop("sign")
                ),
                lambda: snapshot(
                    self._disposals_by_collection.rows_for(signed_weights)
                ),
            ],
        )
        new_disposals = old_disposals.unionByName(signed_disposals)
        join_deltas = _compute_disposal_deltas(
            signed_disposals, old_weights
        ), _compute_weight_deltas(new_disposals, signed_weights)
        signed_plants = _compute_signed_deltas(self._plants, "plant_id", plants)
        sum_deltas = snapshot(
            _sum_by_plant(*join_deltas, _compute_plant_deltas(signed_plants))
        )
        sums = _sum_by_plant(
            last_per_key(self._sums.rows_for(sum_deltas), ["plant_id"], "state_no"),
            sum_deltas,
        )
        outputs = {
            "collection": signed_weights,
            "disposal": signed_disposals,
            "plant": signed_plants,
            "sums": sums,
        }
        return union_allow_missing_columns(
            *(df.withColumn("target", lit(name)) for name, df in outputs.items())
        )

    def _catch_up(self) -> None:
        """Replay the latest journal entry into any table missing it, then refresh the view."""
        labels = self._journal.labels()
        targets = {
            self.collections: "collection",
            self.disposals: "disposal",
            self._disposals_by_collection: "disposal",
            self._plants: "plant",
            self._sums: "sums",
        }

        def replay_latest_entry(table: IncrementalTable) -> None:
            if batch_label(len(labels)) not in table.table.labels():
                df = self._journal.read_part(labels[-1]).filter(
                    col("target") == targets[table]
                )
                table.add(df.select(table.table.read().columns), len(labels))

        if labels:
            run_concurrently(
                self._spark, [partial(replay_latest_entry, table) for table in targets]
            )
        if self._sums.table.exists():
            self.read().createOrReplaceTempView(CURRENT_SUMMARY_VIEW)


def plant_summary_refresh(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored plant summary with four change batches.

    State 0 covers the disposals of the reporting year. The batches then insert later disposals,
    apply each collection's latest positive weight update, mark in-progress disposals completed,
    and apply collection deletes, cascading to disposals. Returns all five stored states.
    The latest is registered as the temp view ``current_plant_summary``.
    """
    table_names = (
        "processing_plant",
        "waste_collection",
        "disposal",
        "collection_change",
    )
    plants, collections, disposals, change_requests = tables = read_tables(
        spark, data_dir, *table_names
    )
    warehouse = Warehouse(spark, output_dir)
    pin_inputs(warehouse.table("plant_summary_input"), dict(zip(table_names, tables)))
    summary = PlantSummary(warehouse)
    in_period = col("date_processed") <= PERIOD_END
    summary.open_with(plants, collections, disposals.filter(in_period))
    batches = _generate_change_batches(
        summary, disposals.filter(~in_period), change_requests
    )
    states = [0, *(summary.refresh(label, **changes) for label, changes in batches)]
    return union_all(
        summary.read(n).select(lit(n).alias("state_no"), "*") for n in states
    )


def _generate_change_batches(
    summary: PlantSummary, later_disposals: DataFrame, change_requests: DataFrame
) -> Iterator[tuple[str, dict[str, RowChanges]]]:
    """Yield batches lazily, so each is built only after the previous ones have been applied."""
    yield "later_disposals", {"disposals": RowChanges(later_disposals)}
    updates = change_requests.filter("op = 'UPDATE' AND weight > 0").select(
        "change_id", *_COLLECTION_COLUMNS
    )
    latest_updates = last_per_key(updates, ["collection_id"], "change_id")
    matched_updates = latest_updates.join(
        summary.collections.rows_for(updates), "collection_id", "left_semi"
    )
    yield "new_weights", {"collections": RowChanges(matched_updates)}
    in_progress_df = summary.disposals.read().filter("status = 'Processing'")
    yield "completions", {
        "disposals": RowChanges(in_progress_df.withColumn("status", lit("Completed")))
    }
    yield "deletions", {
        "collections": RowChanges(deleted=change_requests.filter("op = 'DELETE'"))
    }


def _compute_signed_deltas(
    table: SignedTable,
    key: str,
    changes: RowChanges,
    cascade_deletes: DataFrame | None = None,
) -> DataFrame:
    """Return deltas that retract the stored rows for all affected keys and add the upserts."""
    upserts = table.table.read().limit(0)
    if changes.upserted is not None:
        upserts = snapshot(
            conform_to_schema(with_sign(changes.upserted, 1), upserts.schema)
        )
        if (
            violation := upserts.groupBy(key)
            .count()
            .filter(f"count > 1 OR {key} IS NULL")
            .first()
        ):
            raise ConstraintViolationError(
                f"a batch needs one row per {key}, unlike {violation[key]}"
            )
    affected_keys = upserts.select(key)
    if deleted_keys := [
        df.select(key) for df in (changes.deleted, cascade_deletes) if df is not None
    ]:
        affected_keys = affected_keys.union(snapshot(union_all(deleted_keys)))
    elif changes.upserted is None:
        return upserts
    return snapshot(
        netted(with_sign(table.rows_for(affected_keys), -1).unionByName(upserts))
    )


def _compute_disposal_deltas(
    signed_disposals: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute the measure deltas from signed disposals, using the given collection weights."""

    def sign_if(condition: Column) -> Column:
        return when(condition, col("sign"))

    return lookup(signed_disposals, weights, "collection_id", "left").select(
        "plant_id",
        col("sign").alias("records"),
        sign_if(col("weight").isNotNull()).alias("weighed"),
        expr("sign * weight AS processed"),
        *(
            sign_if(col("status") == value).alias(name)
            for name, value in STATUS_COLUMNS.items()
        ),
    )


def _compute_weight_deltas(
    signed_disposals: DataFrame, signed_weights: DataFrame
) -> DataFrame:
    """Compute the measure deltas from collection weight changes, for the given disposals."""
    collection_deltas = signed_weights.groupBy("collection_id").agg(
        expr("sum(if(weight IS NULL, 0, sign)) AS weighed"),
        expr("sum(sign * weight)").cast(TOTAL).alias("weight"),
    )
    return lookup(signed_disposals, collection_deltas, "collection_id").selectExpr(
        "plant_id", "sign * weighed AS weighed", "sign * weight AS processed"
    )


def _compute_plant_deltas(signed_plants: DataFrame) -> DataFrame:
    return signed_plants.withColumnRenamed("sign", "listed")


def _sum_by_plant(*dfs: DataFrame) -> DataFrame:
    sums = (
        or_zero(F.sum(name)).cast(dtype).alias(name)
        for name, dtype in _MEASURE_TYPES.items()
    )
    return union_allow_missing_columns(*dfs).groupBy("plant_id").agg(*sums)
