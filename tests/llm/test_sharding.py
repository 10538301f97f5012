import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from kerbflow.errors import ConfigurationError
from kerbflow.llm import queries
from kerbflow.llm.best_fit import BinCapacityTree, best_fit_decreasing
from kerbflow.llm.sharding import assign_shards, plan_balanced_shards, write_shards
from kerbflow.sources.values import values_frame
from tests.llm.support import (
    documents,
    edge_case_rows,
    sample_rows,
    with_conflicting_columns,
    write_folder,
)
from tests.support import collect_sorted_rows


def reference_best_fit(sizes, capacity):
    fill_levels = []
    for size in sorted(sizes, reverse=True):
        candidates = [level for level in fill_levels if level + size <= capacity]
        if candidates:
            fill_levels[fill_levels.index(max(candidates))] += size
        else:
            fill_levels.append(size)
    return sorted(fill_levels)


def get_fill_levels(plan, sizes):
    fill_levels = Counter()
    remaining = iter(sorted(sizes, reverse=True))
    for bin_id, count in plan:
        fill_levels[bin_id] += sum(next(remaining) for _ in range(count))
    return sorted(fill_levels.values())


@pytest.mark.parametrize("largest", [5, 120, 5000])
def test_histogram_packing_matches_sequential_packing(largest):
    sizes = random.Random(largest).choices(range(1, largest + 1), k=800)
    for capacity in (largest - 1, largest + 3, 4 * largest):
        plan = best_fit_decreasing(Counter(sizes).items(), capacity)
        assert get_fill_levels(plan, sizes) == reference_best_fit(sizes, capacity)


def test_tree_stays_balanced_under_sorted_inserts_and_removals():
    tree = BinCapacityTree()
    for free_capacity in range(4096):
        tree.add(free_capacity, -free_capacity)
    assert tree.height == 13
    assert [tree.pop_tightest(50) for _ in range(4000)] == [
        (n, -n) for n in range(50, 4050)
    ]
    assert tree.height <= 9 and tree.pop_tightest(4096) is None


def test_oversized_group_does_not_skew_other_shards():
    sizes = [10**6, *range(1, 400)]
    *other_sizes, largest_size = get_fill_levels(
        plan_balanced_shards(list(Counter(sizes).items()), 8), sizes
    )
    assert (
        largest_size == 10**6
        and len(other_sizes) == 7
        and max(other_sizes) - min(other_sizes) <= 7
    )


@pytest.mark.parametrize("size", [1, 100_000])
def test_equal_sized_groups_are_distributed_evenly(size):
    for count in range(1, 40):
        fill_levels = get_fill_levels(
            plan_balanced_shards([(size, count)], 8), [size] * count
        )
        assert (
            len(fill_levels) == min(count, 8)
            and max(fill_levels) - min(fill_levels) <= size
        )


@pytest.mark.parametrize("digits, shards", [(None, 1), (14, 2)])
def test_sizes_are_exact_unless_rounding_is_enabled(spark, digits, shards):
    df = values_frame(spark, [("a", 50_001), ("b", 49_999)], "family string, bytes int")
    columns = map(col, ("bytes", "family", "family"))
    assigned_df = assign_shards(df, *columns, capacity=100_000, size_digits=digits)
    assert len(set(collect_sorted_rows(assigned_df, "shard"))) == shards


def test_documents_fill_eight_balanced_shards_with_duplicates_colocated(
    spark, tmp_path
):
    sample = sample_rows("documents", "doc_id", "text", scale="sf0.01")
    rows = sample + edge_case_rows() + [(2000 + n, "one hot text") for n in range(500)]
    folder = write_folder(tmp_path, documents=documents(spark, rows, clashing=True))
    actual = queries.document_shards(spark, folder).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes") for doc_id, data in encoded
    ]
    assert Counter(row[:4] for row in actual) == Counter(expected)
    rows_by_shard = defaultdict(list)
    for row in actual:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(8))
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    sizes = [sum(row.size for row in rows) for rows in rows_by_shard.values()]
    assert max(sizes) < 1.005 * min(sizes)
    assert len({(row.text_crc32, row.shard) for row in actual}) == len(
        {row[2] for row in expected}
    )


def test_fixed_capacity_shards_match_sequential_packing(spark, as_if_large, tmp_path):
    rng = random.Random(4)
    families = [None, *"abcdefghijklmnopqrst"]
    rows = [(n, rng.choice(families), rng.randrange(60)) for n in range(90)]
    df = with_conflicting_columns(
        values_frame(spark, rows, "nr int, family string, bytes int")
    )
    assigned_df = assign_shards(
        df, col("bytes"), col("family"), col("nr"), capacity=200
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    bytes_by_family = Counter()
    for _, family, size in rows:
        bytes_by_family[family] += size
    fill_levels = sorted(
        total for _, total in stored_df.groupBy("shard").sum("bytes").collect()
    )
    assert fill_levels == reference_best_fit(bytes_by_family.values(), 200)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = pq.read_table(shard_dir)["slot"].to_pylist()
        assert slots == list(range(len(slots)))
    assert collect_sorted_rows(stored_df, "nr", "key") == [
        (n, "key") for n in range(90)
    ]
    with pytest.raises(ConfigurationError):
        assign_shards(df, col("bytes"), col("family"), col("nr"))


def test_empty_input_returns_no_shards(spark, tmp_path):
    folder = write_folder(tmp_path, documents=documents(spark, []))
    assert queries.document_shards(spark, folder).isEmpty()
