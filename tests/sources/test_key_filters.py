from kerbflow.jobs.storage.screening import (
    key_filter_report,
    screened_collection_insert,
)
from kerbflow.sources import key_filters
from kerbflow.sources.key_filters import KeyBloomFilters
from kerbflow.sources.values import values_frame
from tests.support import DAY, records, collect_sorted_rows


def keys(spark, values, data_type="bigint"):
    return values_frame(spark, zip(values), f"id {data_type}")


def test_key_lookup_is_exact_and_reads_only_candidate_files(spark, warehouse):
    table = warehouse.table("ids")
    table.append(spark.range(0, 3_000_000, 50, numPartitions=6))
    table.append(keys(spark, [-(2**63), 2**63 - 1, None, 7, 7]))
    bloom_filters = KeyBloomFilters(warehouse.table("filters"), table.read(), "id")
    batch_df = keys(
        spark, [-(2**63), 2**63 - 1, 2**62, None, *range(120), 2_999_950, 100]
    )
    existing_keys = [
        key for (key,) in collect_sorted_rows(bloom_filters.existing(batch_df))
    ]
    assert existing_keys == [-(2**63), 0, 7, 50, 100, 2_999_950, 2**63 - 1]
    confirmed_df = bloom_filters.confirmed(
        bloom_filters.possible_hits(keys(spark, [600_000], "int"))
    )
    assert collect_sorted_rows(confirmed_df) == [(600_000,)]
    assert len(set(confirmed_df.inputFiles()) & set(table.read().inputFiles())) == 1


def test_bloom_filters_refresh_after_append_and_replace(spark, warehouse, monkeypatch):
    monkeypatch.setattr(key_filters, "_MAX_PARTS", 2)
    table = warehouse.table("ids")
    filter_table = warehouse.table("filters")

    def get_existing_keys():
        return collect_sorted_rows(
            KeyBloomFilters(filter_table, table.read(), "id").existing(spark.range(10))
        )

    table.append(keys(spark, [1, 2]))
    assert (
        get_existing_keys() == get_existing_keys() == [(1,), (2,)]
        and len(filter_table.labels()) == 1
    )
    table.append(keys(spark, [5]))
    assert get_existing_keys() == [(1,), (2,), (5,)]
    assert collect_sorted_rows(
        filter_table.read_part(filter_table.labels()[-1]).dropna(), "lowest", "highest"
    ) == [(5, 5)]
    table.replace(keys(spark, [2, 9]))
    assert get_existing_keys() == [(2,), (9,)]


def test_measured_false_positive_rate_matches_theoretical_rate(spark, inputs):
    folder = inputs(
        waste_collection=records("collection_id", *zip(range(0, 26_000, 4))),
        collection_change=records("collection_id", *zip(range(26_000))),
    )
    report = {row.table_name: row for row in key_filter_report(spark, folder).collect()}
    stats = report["waste_collection"]
    assert (stats.probed_keys, stats.stored_keys) == (26_000, 6_500)
    assert 0.005 < stats.false_positive_rate < 0.012
    assert (report["client"].false_positive_rate, report["client"].files_read) == (
        None,
        0,
    )


def test_retried_load_is_idempotent(spark, inputs, warehouse):
    defaults = {
        "collector_id": 1,
        "type_id": 1,
        "date_collected": DAY,
        "weight": 5,
        "op": "INSERT",
    }
    change_feed = records(
        "change_id collection_id client_id", (1, 1, 1), (2, 2, 9), (3, 2, 1), **defaults
    )
    parent_tables = {
        name: [{}] for name in ("waste_collection", "collector", "client", "waste_type")
    }
    folder = inputs(collection_change=change_feed, **parent_tables)
    for expected_last_outcome in ("accepted", "duplicate"):
        decisions_df = screened_collection_insert(spark, folder, warehouse.folder)
        assert [outcome for *_, outcome in collect_sorted_rows(decisions_df)] == [
            "duplicate",
            "unknown_reference",
            expected_last_outcome,
        ]
    assert collect_sorted_rows(
        warehouse.table("waste_collection").read(), "collection_id"
    ) == [(1,), (2,)]
