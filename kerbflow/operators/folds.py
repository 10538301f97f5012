"""Stateful folds that window functions cannot express, as each decision depends on the last.

Spark groups and sorts the rows. The folds process them as a stream of Arrow batches, with all
amounts in integer hundredths.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# Sentinel for "no limit"; sums of real weights stay far below it.
UNLIMITED = 2**61

# Pickle the fold functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    loop: Callable[[Batches], Batches],
    added: str,
) -> DataFrame:
    """Run ``loop`` over each group in ``order``; it appends the columns in the DDL ``added``."""
    is_first = row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    ordered = rows.withColumn("_first", is_first).sortWithinPartitions(*keys, *order)
    schema = StructType(ordered.schema.fields + StructType.fromDDL(added).fields)
    return ordered.mapInArrow(loop, schema).drop("_first")


def _iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(
        *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in columns)
    )


def admit(batches: Batches) -> Batches:
    """Append ``_used``: the group's initial ``_filled`` amount plus previously accepted amounts."""
    columns = ("_first", "_filled", "_amount", "_room")
    used = 0
    for batch in batches:
        used_before = []
        for is_first, initial_used, amount, capacity in _iter_rows(batch, *columns):
            if is_first:
                used = initial_used
            used_before.append(used)
            if used + amount <= capacity:
                used += amount
        yield batch.append_column("_used", pa.array(used_before, pa.int64()))


def apply_changes(batches: Batches) -> Batches:
    """Append each change's ``effect``, prior item amount (``_before``) and delta (``_gain``)."""
    columns = ("_first", "_item", "op", "_amount", "_present", "_held", "_room")
    used, state = 0, {}
    for batch in batches:
        effects, old_amounts, deltas = [], [], []
        for is_first, item, op, amount, exists, old_amount, capacity in _iter_rows(
            batch, *columns
        ):
            if is_first:
                used, state = 0, {}
            exists, old_amount = state.get(item, (exists, old_amount))
            effect, delta = "ignored", 0
            if op == "DELETE" and exists:
                effect, delta, state[item] = "applied", -old_amount, (False, 0)
            elif op == ("UPDATE" if exists else "INSERT"):
                if amount <= 0:
                    effect = "invalid"
                elif used + amount - old_amount > capacity:
                    effect = "over_capacity"
                else:
                    effect, delta, state[item] = (
                        "applied",
                        amount - old_amount,
                        (True, amount),
                    )
            used += delta
            effects.append(effect)
            old_amounts.append(old_amount)
            deltas.append(delta)
        batch = batch.append_column("effect", pa.array(effects, pa.string()))
        batch = batch.append_column("_before", pa.array(old_amounts, pa.int64()))
        yield batch.append_column("_gain", pa.array(deltas, pa.int64()))
