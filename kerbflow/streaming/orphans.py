"""Alerts for pickups and disposals that are not matched within a time window.

These are the unmatched rows of a stream-stream full outer join with an event-time watermark.
Spark's built-in join would silently drop late rows, and would join all rows of a hot collection id
in a single task. The watermark and the pending rows are therefore kept in state tables, and each
row is compared with at most six timestamps from the other side instead of with its rows.
"""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exists,
    explode,
    expr,
    flatten,
    lit,
    pmod,
)
from pyspark.sql.streaming import DataStreamWriter

from kerbflow.errors import ConfigurationError
from kerbflow.operators.joins import lookup
from kerbflow.sources.incremental import batch_label
from kerbflow.sources.scratch import snapshot, temporary_snapshots
from kerbflow.sources.tables import Folders, read_tables
from kerbflow.sources.values import values_frame
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming.feeds import (
    DEFAULT_BATCHES,
    Inbox,
    split_feeds_by_sequence,
    replay,
)
from kerbflow.streaming.sinks import for_each_batch

DEFAULT_WAIT_HOURS = 168

_JOB = "orphan_alerts"
_EVENT_COLUMNS = ("side", "row_id", "collection_id", "seen_at")
_EVENT_SCHEMA = (
    "side string, row_id bigint, collection_id bigint, seen_at timestamp_ntz"
)
_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_MIN_TIME_MICROS = -(2**62)


class _WatermarkState(NamedTuple):
    """The wait duration, each side's latest event time and the watermark, in microseconds."""

    wait: int
    collection: int = _MIN_TIME_MICROS
    disposal: int = _MIN_TIME_MICROS
    watermark: int = _MIN_TIME_MICROS


class OrphanDetector:
    """Track pending rows, writing unmatched ones to ``alerts`` and late arrivals to ``late``.

    The watermark is the slower feed's latest event time minus the ``lateness`` allowed within a
    feed. Once it passes the end of a row's wait window, the row is evicted, with an alert if it is
    unmatched. A row older than the watermark is recorded as late, since its match may already have
    been evicted, but it can still match a pending row.
    """

    def __init__(
        self, warehouse: Warehouse, wait: timedelta, lateness: timedelta = timedelta()
    ):
        if min(wait, lateness) < timedelta():
            raise ConfigurationError(
                "neither the wait nor the lateness can be negative"
            )
        self.alerts = warehouse.table("orphan_alert")
        self.late = warehouse.table("orphan_late_row")
        self._rows = warehouse.table("orphan_watch_row")
        self._clocks = warehouse.table("orphan_watch_clock")
        self._warehouse = warehouse
        self._wait = wait // _MICROSECOND
        self._lateness = lateness // _MICROSECOND
        if (stored_wait := self._clock().wait) != self._wait:
            raise ConfigurationError(
                f"this watch waits {stored_wait * _MICROSECOND}; give a new output folder"
            )

    def writer(self, pickups: DataFrame, disposal_log: DataFrame) -> DataStreamWriter:
        """Build a writer that detects orphans in the pickup and disposal log streams."""
        # Ignored log rows get a null collection id, but still advance their feed's event time.
        collection_id_expr = (
            "if(op = 'INSERT' AND disposal_id IS NOT NULL, collection_id, NULL)"
        )
        events = pickups.selectExpr(
            "'collection'", "arrival_no", "collection_id", "received_at"
        )
        events = events.union(
            disposal_log.selectExpr(
                "'disposal'", "log_id", collection_id_expr, "changed_at"
            )
        )
        return for_each_batch(
            events.toDF(*_EVENT_COLUMNS), self._warehouse, _JOB, self._take
        )

    def advance(self, event_time: datetime | None = None) -> None:
        """Advance the watermark to ``event_time``, or past all open wait windows if omitted.

        Useful when a feed is idle. Call it only while the stream is not running.
        """
        self._publish()
        state = self._clock()
        final_watermark = max(state.collection, state.disposal) + self._wait + 1
        watermark = (
            final_watermark
            if event_time is None
            else (event_time - _EPOCH) // _MICROSECOND
        )
        if watermark > state.watermark:
            label = f"advance{watermark - _MIN_TIME_MICROS}"
            with temporary_snapshots(self._warehouse.spark):
                self._step(
                    self._no_rows(), state, state._replace(watermark=watermark), label
                )

    def waiting(self) -> DataFrame:
        """Return the rows still in state. ``settled`` rows are kept only to match other rows."""
        if not self._clocks.exists():
            return self._no_rows().withColumn("settled", lit(False))
        return self._judged().filter("is_open").select(*_EVENT_COLUMNS, "settled")

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        self._publish()
        if batch_label(batch_id) in self._clocks.labels():
            return
        old_state = self._clock()
        max_event_times = (
            batch.groupBy("side").agg(F.max(_to_micros("seen_at"))).collect()
        )
        new_state = old_state._replace(
            **{side: max(ts, getattr(old_state, side)) for side, ts in max_event_times}
        )
        watermark = max(
            old_state.watermark,
            min(new_state.collection, new_state.disposal) - self._lateness,
        )
        self._step(
            batch,
            old_state,
            new_state._replace(watermark=watermark),
            batch_label(batch_id),
        )

    def _step(
        self,
        batch: DataFrame,
        old_state: _WatermarkState,
        new_state: _WatermarkState,
        label: str,
    ) -> None:
        """Write the evaluated rows, commit them by writing the watermark state, then publish."""
        pending = self.waiting()
        is_late = _to_micros("seen_at") < old_state.watermark
        new_rows = batch.dropna(subset="collection_id").distinct()
        new_rows = new_rows.join(pending, ["side", "row_id"], "left_anti").select(
            *_EVENT_COLUMNS, is_late.alias("settled"), is_late.alias("is_late")
        )
        events = snapshot(
            new_rows.unionByName(pending.withColumn("is_late", lit(False)))
        )
        evaluated = _with_counterpart(events, self._wait).select(
            *_EVENT_COLUMNS,
            expr("settled OR has_counterpart AS settled"),
            (_to_micros("seen_at") + self._wait >= new_state.watermark).alias(
                "is_open"
            ),
            "is_late",
        )
        step_label = f"{label}_{len(self._clocks.labels()) + 1}"
        self._rows.replace(evaluated, step_label)
        schema = ", ".join(f"{name} bigint" for name in new_state._fields)
        self._clocks.replace(
            values_frame(self._warehouse.spark, [new_state], schema), label
        )
        self._publish()
        self._rows.remove_own_superseded(spared_label=step_label)

    def _publish(self) -> None:
        for label in self._clocks.labels()[-1:]:
            evaluated = self._judged()
            self.alerts.append(
                evaluated.filter("NOT (settled OR is_open)").select(*_EVENT_COLUMNS),
                label,
            )
            self.late.append(evaluated.filter("is_late").select(*_EVENT_COLUMNS), label)

    def _judged(self) -> DataFrame:
        """Read the rows of the last committed step. The step number excludes failed attempts."""
        labels = self._clocks.labels()
        return self._rows.read_part(f"{labels[-1]}_{len(labels)}")

    def _clock(self) -> _WatermarkState:
        return (
            _WatermarkState(*self._clocks.read().first())
            if self._clocks.exists()
            else _WatermarkState(self._wait)
        )

    def _no_rows(self) -> DataFrame:
        return values_frame(self._warehouse.spark, [], _EVENT_SCHEMA)


def stream_orphan_alerts(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    wait_hours: float = DEFAULT_WAIT_HOURS,
    batches: int = DEFAULT_BATCHES,
    close: bool = True,
) -> DataFrame:
    """Emit one alert for each pickup or inserted disposal that is unmatched within the wait window.

    A match has the same collection id and an event time at most ``wait_hours`` (seven days by
    default) earlier or later. Both feeds are replayed together in event-time order, and alerts are
    written as windows expire. All remaining windows expire at the end of the input; set ``close``
    to false if more data is expected. Late rows from subsequent runs are written to
    ``orphan_late_row``. Returns all alerts so far.
    """
    pickups, disposal_log = read_tables(
        spark, data_dir, "collection_fragment", "disposal_log"
    )
    warehouse = Warehouse(spark, output_dir)
    detector = OrphanDetector(warehouse, timedelta(hours=wait_hours))
    inboxes = [
        Inbox(warehouse, _JOB, name) for name in ("collection_fragment", "disposal_log")
    ]
    feeds = [
        (inboxes[0].undelivered(pickups, "arrival_no"), _to_micros("received_at")),
        (inboxes[1].undelivered(disposal_log, "log_id"), _to_micros("changed_at")),
    ]
    writer = detector.writer(*(inbox.stream() for inbox in inboxes))
    replay(writer, dict(zip(inboxes, split_feeds_by_sequence(feeds, batches))))
    if close:
        detector.advance()
    return detector.alerts.read()


def _to_micros(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to epoch microseconds, regardless of session time zone."""
    return expr(f"({column} - TIMESTAMP_NTZ '{_EPOCH}') div INTERVAL '0.000001' SECOND")


def _with_counterpart(events: DataFrame, wait_micros: int) -> DataFrame:
    """Add ``has_counterpart``, true if the other side has a match within ``wait_micros``.

    Event times are grouped into buckets of that width. Any row from the other side in the same
    bucket is in range, and for adjacent buckets only the min and max timestamps need checking.
    """
    event_time = col("at")
    bucket_width = max(wait_micros, 1)
    bucketed = events.withColumn("at", _to_micros("seen_at")).withColumn(
        "cell", event_time - pmod(event_time, bucket_width)
    )
    candidate_times = (
        bucketed.groupBy("collection_id", "side", "cell")
        .agg(array(F.min(event_time), F.max(event_time)).alias("ends"))
        .withColumn("side", expr("if(side = 'disposal', 'collection', 'disposal')"))
        .withColumn(
            "cell",
            explode(array(*(col("cell") + n * bucket_width for n in (-1, 0, 1)))),
        )
        .groupBy("collection_id", "side", "cell")
        .agg(flatten(collect_list("ends")).alias("times"))
    )
    has_match = exists(
        "times", lambda ts: F.abs(ts - event_time) <= wait_micros
    ).eqNullSafe(True)
    joined = lookup(
        bucketed, candidate_times, ["collection_id", "side", "cell"], "left"
    )
    return joined.select(*events.columns, has_match.alias("has_counterpart"))
