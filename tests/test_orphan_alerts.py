from datetime import timedelta
from itertools import count

import pytest

from kerbflow.errors import ConfigurationError
from kerbflow.sources.tables import read_table
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming.feeds import Inbox, drain
from kerbflow.streaming.orphans import OrphanDetector
from tests.support import NOON, records, collect_sorted_rows

WAIT = timedelta(hours=10)
INSERT = {"op": "INSERT", "disposal_id": 1}
MICROSECOND_IN_HOURS = 1 / 3_600_000_000


@pytest.fixture
def deliver(spark, inputs, warehouse):
    """Return a function that delivers a batch and processes it with a restarted detector.

    Rows are ``(row_id, collection_id, hours after noon)`` tuples.
    """
    batch_ids = count()

    def with_timestamps(rows):
        return [(*keys, NOON + timedelta(hours=hours)) for *keys, hours in rows]

    def run_detector(pickups=(), disposals=()):
        tables = {
            "collection_fragment": records(
                "arrival_no collection_id received_at", *with_timestamps(pickups)
            ),
            "disposal_log": records(
                "log_id collection_id changed_at", *with_timestamps(disposals), **INSERT
            ),
        }
        folder = inputs(**tables)
        reopened_warehouse = Warehouse(spark, warehouse.folder)
        inboxes = [Inbox(reopened_warehouse, "watched", table) for table in tables]
        for inbox, table in zip(inboxes, tables):
            inbox.deliver(read_table(spark, folder, table), str(next(batch_ids)))
        detector = OrphanDetector(reopened_warehouse, WAIT)
        drain(detector.writer(*(inbox.stream() for inbox in inboxes)))
        return detector

    return run_detector


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df, "row_id")]


def test_alerts_on_timeout_and_quarantines_late_rows(deliver):
    detector = deliver(
        [(1, 1, 0), (2, 2, 0), (3, None, 10)], [(11, 9, 0), (11, 9, 0), (12, 8, 10)]
    )
    assert ids(detector.alerts.read()) == [] and ids(detector.waiting()) == [
        1,
        2,
        11,
        12,
    ]

    detector = deliver(
        [(4, 4, 15)],
        [(12, 8, 10), (13, 1, 10), (14, 2, 10 + MICROSECOND_IN_HOURS), (15, None, 12)],
    )
    assert ids(detector.alerts.read()) == [2, 11] and ids(detector.waiting()) == [
        4,
        12,
        13,
        14,
    ]

    detector = deliver([(5, 8, 11), (6, 9, 1), (7, 1, 20)])
    assert ids(detector.late.read()) == [5, 6] and ids(detector.alerts.read()) == [
        2,
        11,
    ]
    detector.advance(NOON + timedelta(hours=25))
    assert ids(detector.alerts.read()) == [2, 11, 14]
    for _ in range(2):
        detector.advance()
        assert (
            ids(detector.alerts.read()) == [2, 4, 11, 14]
            and detector.waiting().isEmpty()
        )


@pytest.mark.parametrize("table", ["orphan_watch_clock", "orphan_late_row"])
def test_emits_alerts_exactly_once_after_interruption(
    deliver, warehouse, stopped_at, table
):
    with stopped_at(table):
        deliver([(1, 1, 0), (2, 2, 30)], [(11, 3, 30)])
    detector = deliver([(3, 4, 31)], [(12, 2, 31)])
    with stopped_at("orphan_alert", write=2):
        detector.advance()
    detector.advance()
    assert ids(detector.alerts.read()) == [1, 3, 11] and ids(detector.late.read()) == []
    with pytest.raises(ConfigurationError, match="this watch waits 10:00:00"):
        OrphanDetector(warehouse, 2 * WAIT)


def test_reprocesses_interrupted_batch_after_clock_advances(deliver, stopped_at):
    detector = deliver([(1, 1, 0)], [(11, 2, 0)])
    with stopped_at("orphan_watch_clock"):
        deliver([(2, 3, 30)], [(12, 3, 30)])
    detector.advance(NOON + 2 * WAIT)
    assert ids(deliver().alerts.read()) == [1, 11]


def test_handles_hot_key_without_join_explosion(deliver):
    row_ids = range(30_000)
    detector = deliver(
        [(n, 7, n / 1000) for n in row_ids],
        [(n, 7, 15.0005 + n / 1000) for n in row_ids],
    )
    detector.advance()
    alert_counts_df = detector.alerts.read().groupBy("side").count()
    assert collect_sorted_rows(alert_counts_df) == [
        ("collection", 5001),
        ("disposal", 5001),
    ]
