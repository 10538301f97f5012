from datetime import timedelta

from kerbflow import cli
from kerbflow.jobs.audit.history import disposal_version_history, disposals_as_of
from tests.support import NOON, configured, records, collect_sorted_rows

ONE, TWO, THREE = (NOON + timedelta(hours=hours) for hours in (1, 2, 3))
LOG = [
    (7, "UPDATE", 1, THREE, "revived"),
    (1, "INSERT", 1, NOON, "first"),
    (3, "UPDATE", 1, ONE, "second"),
    (3, "UPDATE", 1, ONE, "second"),
    (5, "DELETE", 1, TWO, "second"),
    (2, "DELETE", 2, NOON, "never there"),
    (4, "INSERT", None, ONE, None),
]


def test_version_history_and_as_of_queries_at_validity_boundaries(
    spark, inputs, warehouse
):
    folder = inputs(
        disposal_log=records("log_id op disposal_id changed_at facility", *LOG)
    )
    history_df = disposal_version_history(spark, folder, warehouse.folder)
    assert collect_sorted_rows(
        history_df, "version_no", "facility", "valid_from", "valid_to", "ended_by"
    ) == [
        (1, "first", NOON, ONE, "UPDATE"),
        (2, "second", ONE, TWO, "DELETE"),
        (3, "revived", THREE, None, None),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        timestamps = (ONE - timedelta(microseconds=1), ONE, TWO)
        snapshots = [
            collect_sorted_rows(disposals_as_of(history_df, ts), "facility")
            for ts in timestamps
        ]
    assert snapshots == [[("first",)], [("second",)], []]
    folder_args = ["--input", warehouse.folder, "--output", warehouse.folder]
    assert cli.main(["as-of", THREE.isoformat(), *folder_args]) == 0
    assert collect_sorted_rows(
        warehouse.table("disposals_as_of").read(), "facility"
    ) == [("revived",)]
