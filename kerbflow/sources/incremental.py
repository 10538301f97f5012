"""Keyed merge-on-read tables to which each batch idempotently appends its changes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from kerbflow.operators.changes import last_per_key
from kerbflow.operators.joins import lookup
from kerbflow.operators.pruning import prune_by_key_ranges
from kerbflow.sources.warehouse import Table

MAX_PARTS = 16

_INITIAL_LABEL = "opening"


def batch_label(batch_id: int) -> str:
    """Return the label that serves as a batch's idempotency key."""
    return f"batch{batch_id}"


class IncrementalTable:
    """A keyed table to which each batch appends only its changes.

    ``merge_fn`` is applied on read and may reduce each key's rows to one. Rows are clustered by
    the first key column, so a batch scans only the ranges near its own keys. The newest parts are
    periodically compacted, while large older parts are left untouched. The cost of a batch
    therefore scales with its changes rather than with the table size.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.table = table
        self._keys = list(keys)
        self._combine = merge_fn

    def open_with(self, rows: DataFrame) -> None:
        """Write the initial load that precedes all batches, unless it is already committed."""
        self.table.append(self._clustered(rows), _INITIAL_LABEL)

    def add(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's changes unless already committed, and return the stored batch."""
        stored_df = self.table.append(
            changes_df.sortWithinPartitions(self._keys), batch_label(batch_id)
        )
        if self.table.part_count() > MAX_PARTS:
            # Superseded parts are deleted one compaction later, when no reader still uses them.
            self.table.remove_own_superseded(spared_label=_INITIAL_LABEL)
            self.table.combine_newest(lambda rows: self._clustered(self._combine(rows)))
        return stored_df

    def read(self) -> DataFrame:
        """Read the full table and apply the merge function."""
        return self._combine(self.table.read())

    def rows_for(self, batch_df: DataFrame) -> DataFrame | None:
        """Return the merged rows for a batch's keys, or None if the table does not exist yet."""
        if not self.table.exists():
            return None
        pruned_df = prune_by_key_ranges(self.table.read(), batch_df, self._keys[0])
        batch_keys_df = batch_df.select(self._keys).distinct()
        return self._combine(lookup(pruned_df, batch_keys_df, self._keys, "left_semi"))

    def _clustered(self, rows: DataFrame) -> DataFrame:
        # Salt with the row hash so that a hot key can span multiple range partitions.
        partitioned_df = rows.repartitionByRange(*self._keys, xxhash64(*rows.columns))
        return partitioned_df.sortWithinPartitions(self._keys)


class UpsertTable(IncrementalTable):
    """An incremental table that keeps the row from the latest batch for each key."""

    def __init__(self, table: Table, keys: Sequence[str]):
        super().__init__(table, keys, lambda rows: last_per_key(rows, keys, "batch_id"))

    def open_with(self, rows: DataFrame) -> None:
        """Write the initial load as batch -1, so that any batch takes precedence over it."""
        super().open_with(with_batch_id(rows, -1))

    def add(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's rows."""
        if batch_label(batch_id) in self.table.labels():
            # A streaming aggregation commits state only if the batch is evaluated, even on replay.
            changes_df.write.format("noop").mode("append").save()
        return super().add(with_batch_id(changes_df, batch_id), batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return super().read().drop("batch_id")


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column that identifies the source batch."""
    return rows.withColumn("batch_id", lit(batch_id).cast("bigint"))


class SignedTable(IncrementalTable):
    """An incremental table whose changes have a ``sign``: 1 inserts a row and -1 retracts it."""

    def __init__(self, table: Table, keys: Sequence[str]):
        super().__init__(table, keys, netted)


def with_sign(rows: DataFrame, sign: int) -> DataFrame:
    """Add a ``sign`` column that marks the rows as insertions (1) or retractions (-1)."""
    return rows.withColumn("sign", lit(sign).cast("bigint"))


def netted(rows: DataFrame) -> DataFrame:
    """Sum ``sign`` over otherwise identical rows and drop those that net to zero."""
    net_df = rows.groupBy(rows.drop("sign").columns).agg(F.sum("sign").alias("sign"))
    return net_df.filter("sign <> 0")
