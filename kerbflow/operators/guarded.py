"""Sequential replay of inserts, updates and deletes under a per-group capacity limit.

Deletes free capacity, so a change can depend on every earlier change in its group. A non-hot group
is replayed by one task. In a hot group whose capacity checks are independent of order, each item is
replayed separately. Any other hot group, and any hot item, is split into ordered slices with a
bounded row count, so no single task holds all of it.

Leading slices are processed together as long as their capacity checks are known in advance: either
all requests fit even if nothing is freed, or none fits even after all deletes. Later slices run in
sequential rounds, each starting from the snapshotted result of earlier rounds. The capacity bounds
are recomputed after 1, 2, 4, ... rounds. A group that is full or draining therefore takes a small,
fixed number of rounds. Only a group that keeps changing at its limit needs one round per slice.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    max_by,
    when,
    xxhash64,
)

from kerbflow.functions.measures import from_hundredths, or_zero, to_hundredths
from kerbflow.operators import folds
from kerbflow.operators.frames import union_all
from kerbflow.operators.joins import lookup
from kerbflow.operators.ordering import (
    BLOCK_COLUMN,
    ordered_blocks,
    with_previous_non_null,
)
from kerbflow.operators.pruning import prune_by_key_ranges
from kerbflow.operators.skew import (
    get_hot_key_threshold,
    find_hot_keys,
    split_by_hot_keys,
)
from kerbflow.sources.scratch import snapshot

# Slices run sequentially and each costs a few jobs, so they are larger than the hot key threshold.
_THRESHOLDS_PER_SLICE = 10
_MAX_GAIN_SQL = "greatest(_amount, 0) - least(_held, 0)"
# Capacity required by a valid request, assuming only deletes have been applied before it.
_REQUIRED_CAPACITY_SQL = """CASE WHEN _amount <= 0 THEN NULL WHEN op = 'INSERT' THEN _amount
    WHEN op = 'UPDATE' AND _present THEN _amount - _held END"""


def apply_in_order(
    changes: DataFrame,
    keys: Sequence[str],
    order: str,
    item: str,
    amount: Column,
    stored: Column,
    room: Column,
) -> DataFrame:
    """Add the ``effect`` of each change: applied, ignored, invalid or over_capacity.

    The ``op`` column gives the operation on the ``item``. INSERT adds it if absent, UPDATE sets
    its amount if present, DELETE removes it; anything else is ignored. ``stored`` is the item's
    initial amount, or null if absent. ``room`` is the capacity available above the group's initial
    total, or null for no limit. Keys and items must not be null. Also adds ``amount_before`` (the
    item's previous amount, 0 if absent) and ``gain`` (the change in the group's total).
    """
    keys = list(keys)
    prepared = snapshot(
        changes.withColumns(
            {
                "_item": col(item),
                "_amount": or_zero(to_hundredths(amount)),
                "_present": stored.isNotNull(),
                "_held": or_zero(to_hundredths(stored)),
                "_room": coalesce(to_hundredths(room), lit(folds.UNLIMITED)),
            }
        )
    )
    replay = _replay_with_hot_groups if find_hot_keys(prepared, keys) else _replay
    return replay(prepared, keys, order).select(
        *changes.columns,
        "effect",
        from_hundredths(col("_before")).alias("amount_before"),
        from_hundredths(col("_gain")).alias("gain"),
    )


def _replay(changes: DataFrame, keys: list[str], order: str) -> DataFrame:
    added_schema = "effect string, _before bigint, _gain bigint"
    return folds.fold_groups(changes, keys, [order], folds.apply_changes, added_schema)


def _replay_with_hot_groups(
    changes: DataFrame, keys: list[str], order: str
) -> DataFrame:
    spark = changes.sparkSession
    changes = snapshot(_with_lanes(changes, keys))
    keys = [*keys, "_lane"]
    rows_per_slice = get_hot_key_threshold(spark) * _THRESHOLDS_PER_SLICE
    hot_keys = find_hot_keys(changes, keys, rows_per_slice)
    if not hot_keys:
        return _replay(changes, keys, order)
    hot_rows, regular_rows = split_by_hot_keys(changes, keys, hot_keys)
    num_slices = math.ceil(sum(hot_keys.values()) / rows_per_slice)
    hot_results = _replay_in_rounds(
        ordered_blocks(hot_rows, [*keys, order], num_slices), keys, order
    )
    return _replay(regular_rows, keys, order).unionByName(
        hot_results.drop(BLOCK_COLUMN)
    )


def _with_lanes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Add a ``_lane`` subkey that partitions a group by item if it is never full or always full."""
    max_gain = F.sum(expr(_MAX_GAIN_SQL))
    max_freed = F.sum(expr("greatest(_held, 0)"))
    is_independent = (max_gain <= F.max("_room")) | (F.max("_room") + max_freed <= 0)
    groups = changes.groupBy(*keys).agg(is_independent.alias("_independent"))
    subkey = when(col("_independent"), xxhash64("_item")).otherwise(0)
    return (
        lookup(changes, groups, keys).withColumn("_lane", subkey).drop("_independent")
    )


def _replay_in_rounds(
    blocks: DataFrame, keys: list[str], order: str, most: int = 1
) -> DataFrame:
    """Replay the decided slices, run up to ``most`` sequential rounds, then recurse on the rest."""
    rounds = snapshot(_assign_rounds(blocks, keys))
    first_round, last_round = rounds.agg(F.min("_turn"), F.max("_turn")).first()
    item_spans = (
        blocks.join(rounds, [*keys, BLOCK_COLUMN])
        .groupBy(*keys, "_item")
        .agg(F.max("_turn").alias("_last_turn"), F.min("_turn").alias("_turn"))
        .filter(f"_last_turn > _turn AND _turn <= {most}")
    )
    recurring_items = (
        snapshot(item_spans.orderBy("_turn"))
        if last_round > first_round
        else item_spans
    )
    results, item_state = [], None
    for round_id in range(first_round, min(last_round, most + 1) + 1):
        should_recurse = most < round_id < last_round
        slices = rounds.filter(
            col("_turn").between(round_id, last_round if should_recurse else round_id)
        )
        batch = prune_by_key_ranges(blocks, slices, BLOCK_COLUMN).join(
            slices.drop("_turn"), [*keys, BLOCK_COLUMN]
        )
        if results:
            active_items = recurring_items.filter(
                f"_turn < {round_id} AND _last_turn >= {round_id}"
            )
            item_state = snapshot(
                _accumulate_item_changes(
                    item_state, results[-1], active_items, keys, order
                )
            )
            batch = _carry_state_forward(batch, item_state, keys)
        if should_recurse:
            results.append(
                _replay_in_rounds(snapshot(batch.drop("_fits")), keys, order, 2 * most)
            )
        else:
            results.append(
                snapshot(
                    (_replay if round_id else _replay_decided_slices)(
                        batch, keys, order
                    ).drop("_fits")
                )
            )
    return union_all(results)


def _assign_rounds(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Assign each slice a round (``_turn``). In round 0, every request ``_fits`` or none does."""
    running_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    freed_capacity = (
        blocks.filter("op = 'DELETE' AND _held > 0")
        .groupBy(*keys, "_item")
        .agg(F.min(BLOCK_COLUMN).alias(BLOCK_COLUMN), F.max("_held").alias("_held"))
        .groupBy(*keys, BLOCK_COLUMN)
        .agg(F.sum("_held").alias("_freed"))
    )
    slice_stats = blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        F.sum(expr(_MAX_GAIN_SQL)).alias("_most_gained"),
        F.min(expr(_REQUIRED_CAPACITY_SQL)).alias("_least_needed"),
        F.max("_room").alias("_room"),
    )
    max_capacity = col("_room") + or_zero(F.sum("_freed").over(running_window))
    return (
        slice_stats.join(freed_capacity, [*keys, BLOCK_COLUMN], "left")
        .withColumn("_fits", F.sum("_most_gained").over(running_window) <= col("_room"))
        .withColumn("_may_admit", col("_least_needed") <= max_capacity)
        .withColumn(
            "_in_doubt",
            ~col("_fits") & (count_if("_may_admit").over(running_window) > 0),
        )
        .select(
            *keys,
            BLOCK_COLUMN,
            "_fits",
            count_if("_in_doubt").over(running_window).alias("_turn"),
        )
    )


def _replay_decided_slices(blocks: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Replay slices without a loop, since each request's capacity check (``_fits``) is known.

    An item is present if its latest delete or within-capacity insert was an insert, applied or not.
    That determines every effect, and the item's amount comes from its last applied change.
    """
    item_keys = [*keys, "_item"]
    sets_presence = expr("op = 'DELETE' OR op = 'INSERT' AND _amount > 0 AND _fits")
    presence = when(sets_presence, col("op") == "INSERT")
    is_present = coalesce("_left_present", "_present")
    effect = (
        when(is_present & (col("op") == "DELETE"), "applied")
        .when(
            ~col("op").eqNullSafe(when(is_present, "UPDATE").otherwise("INSERT")),
            "ignored",
        )
        .when(col("_amount") <= 0, "invalid")
        .when(col("_fits"), "applied")
        .otherwise("over_capacity")
    )
    classified = with_previous_non_null(
        blocks, item_keys, order, presence, "_left_present"
    )
    classified = snapshot(classified.withColumn("effect", effect))
    amount = when(col("effect") == "applied", expr("if(op = 'DELETE', 0, _amount)"))
    prev_amount = coalesce("_left_amount", "_held")
    return with_previous_non_null(
        classified, item_keys, order, amount, "_left_amount"
    ).select(
        *blocks.columns,
        "effect",
        prev_amount.alias("_before"),
        or_zero(amount - prev_amount).alias("_gain"),
    )


def _accumulate_item_changes(
    prev_state: DataFrame | None,
    replayed: DataFrame,
    active_items: DataFrame,
    keys: list[str],
    order: str,
) -> DataFrame:
    """Return each changed item's cumulative ``_gain`` and ``_latest`` amount (0 if deleted).

    Items not in ``active_items`` collapse into one row per group, since only their gain is needed.
    """
    applied = replayed.filter("effect = 'applied'").selectExpr(
        *keys, "_item", order, "_gain", "if(op = 'DELETE', 0, _amount) AS _latest"
    )
    history = applied if prev_state is None else applied.unionByName(prev_state)
    item = when(col("_last_turn").isNotNull(), col("_item")).alias("_item")
    history = history.join(active_items, [*keys, "_item"], "left")
    return history.groupBy(*keys, item).agg(
        F.max(order).alias(order),
        F.sum("_gain").alias("_gain"),
        max_by("_latest", order).alias("_latest"),
    )


def _carry_state_forward(
    batch: DataFrame, item_state: DataFrame, keys: list[str]
) -> DataFrame:
    """Update the initial capacity and item amounts of ``batch`` from ``item_state``."""
    group_gains = broadcast(
        item_state.groupBy(*keys).agg(F.sum("_gain").alias("_gained"))
    )
    return (
        lookup(
            batch,
            item_state.select(*keys, "_item", "_latest"),
            [*keys, "_item"],
            "left",
        )
        .join(group_gains, keys, "left")
        .withColumns(
            {
                "_room": col("_room") - or_zero("_gained"),
                "_present": coalesce(col("_latest") > 0, "_present"),
                "_held": coalesce("_latest", "_held"),
            }
        )
        .drop("_gained", "_latest")
    )
