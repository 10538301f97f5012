"""Exactly-once updates to multiple tables, using a write-ahead log of decisions."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit, struct

from kerbflow.errors import ConfigurationError
from kerbflow.operators.frames import union_all
from kerbflow.operators.joins import lookup
from kerbflow.operators.key_sets import filter_by_keys, split_by_keys, with_membership
from kerbflow.schemas import PRIMARY_KEYS
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.warehouse import Table, Warehouse, run_concurrently


def filter_new_rows(table: Table, df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df``, which is unique on ``key``, whose key is not yet in ``table``.

    Stored keys below the minimum key in ``df`` are not read.
    """
    if not table.exists():
        return df
    stored_df = table.read().filter(col(key) >= df.agg(F.min(key)).scalar())
    return df.join(stored_df.select(key), key, "left_anti").select(df.columns)


def require_in_order(
    new_df: DataFrame,
    processed_df: DataFrame,
    order_cols: Sequence[str],
    *groupings: Sequence[str],
) -> None:
    """Raise if a new request sorts before a processed one in the same group, for any grouping.

    Only such late arrivals can make incremental decisions differ from one run over all requests.
    """
    sort_key = struct(*order_cols)
    candidates_df = processed_df.filter(
        col(order_cols[0]) >= new_df.agg(F.min(order_cols[0])).scalar()
    )
    for group_cols in map(list, groupings):
        earliest_df = new_df.groupBy(group_cols).agg(F.min(sort_key).alias("late"))
        latest_df = candidates_df.groupBy(group_cols).agg(
            F.max(sort_key).alias("judged")
        )
        if (
            conflict := earliest_df.join(latest_df, group_cols)
            .filter("late < judged")
            .first()
        ):
            group_values = ", ".join(f"{name} {conflict[name]}" for name in group_cols)
            raise ConfigurationError(
                f"{order_cols[-1]} {conflict.late[-1]} comes too late: it belongs before {conflict.judged[-1]}"
                f", which was judged for the same {group_values}; rejudge, or give a new output folder"
            )


def find_requests_to_reprocess(
    new_df: DataFrame,
    processed_df: DataFrame,
    order_cols: Sequence[str],
    *groupings: Sequence[str],
    rejudge: bool,
) -> DataFrame | None:
    """Return the processed requests whose decisions a new request could change, or None.

    A request is affected if it sorts after a new request in the first grouping, or after a new or
    affected request in the next, and so on. List each grouping before those whose decisions depend
    on it. The last of ``order_cols`` identifies a request. Unless ``rejudge`` is set, finding an
    affected request raises an error.
    """
    if not rejudge:
        require_in_order(new_df, processed_df, order_cols, *groupings)
        return None
    sort_key = struct(*order_cols)
    key = order_cols[-1]
    candidates_df = processed_df.filter(
        col(order_cols[0]) >= lit(new_df.agg(F.min(order_cols[0])).first()[0])
    )
    affected_dfs: list[DataFrame] = []
    for group_cols in map(list, groupings):
        changes_df = union_all(
            df.select(*group_cols, sort_key.alias("_late"))
            for df in (new_df, *affected_dfs)
        )
        earliest_df = snapshot(
            changes_df.groupBy(group_cols).agg(F.min("_late").alias("_late"))
        )
        subsequent_df = lookup(candidates_df, earliest_df, group_cols).filter(
            sort_key > col("_late")
        )
        for seen_df in affected_dfs:
            subsequent_df = subsequent_df.join(seen_df.select(key), key, "left_anti")
        affected_dfs.append(snapshot(subsequent_df.select(processed_df.columns)))
    invalidated_df = union_all(affected_dfs)
    return None if invalidated_df.isEmpty() else invalidated_df


class DecisionJournal:
    """A write-ahead log with one decision per ``key``, and the output tables derived from it.

    ``outputs`` maps each output table to a function that selects its rows from a batch of
    decisions. Revised decisions are first written to ``<name>_revision``, along with the
    ``withdrawn`` ones they replace, and are retained there as an audit trail. Opening a journal
    replays any writes left incomplete by an interrupted run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
        key: str = "id",
    ):
        self.table = warehouse.table(name)
        self.revisions = warehouse.table(f"{name}_revision")
        self._name = name
        self._warehouse = warehouse
        self._outputs = outputs
        self._key = key
        self._catch_up()

    def standing(self, invalidated_df: DataFrame | None = None) -> DataFrame | None:
        """Return stored decisions not in ``invalidated_df``, or None before the first batch."""
        if not self.table.exists():
            return None
        stored_df = self.table.read()
        return (
            stored_df
            if invalidated_df is None
            else without(stored_df, invalidated_df, self._key)
        )

    def record(
        self, decisions_df: DataFrame, invalidated_df: DataFrame | None = None
    ) -> None:
        """Commit a batch of decisions, replacing ``invalidated_df``, and update the output tables.

        Unchanged decisions are not written again, and a table is rewritten only if rows are
        removed from it. Raises if another job has modified an invalidated decision's output row.
        """
        batch_number = len(self.table.labels()) + 1
        label = f"{self._name}{batch_number}"
        if invalidated_df is None:
            self.table.append(decisions_df, label)
        else:
            before_df = invalidated_df.select(decisions_df.columns)
            after_df = snapshot(decisions_df)
            self._for_each_output(self._require_untouched, before_df)
            revision_df = _diff_rows(before_df, after_df, self._key)
            self.revisions.append(
                revision_df.withColumn("batch", lit(batch_number)), label
            )
        self._catch_up()

    def _for_each_output(self, action: Callable, argument: object) -> None:
        actions = [partial(action, name, argument) for name in self._outputs]
        run_concurrently(self._warehouse.spark, actions)

    def _catch_up(self) -> None:
        for label in set(self.revisions.labels()) - set(self.table.labels()):
            self._revise(self._name, self._revision(label), label)
        if labels := self.table.labels():
            self._for_each_output(self._fill, labels)

    def _fill(self, name: str, labels: list[str]) -> None:
        output = self._warehouse.table(name)
        select_rows = self._outputs[name]
        committed_labels = set(output.labels())
        revised_labels = set(self.revisions.labels())
        for label in (label for label in labels if label not in committed_labels):
            if label in revised_labels:
                before_df, after_df = map(
                    select_rows, _split_diff(self._revision(label))
                )
                self._revise(
                    name,
                    _diff_rows(before_df, after_df, self._key_in(name, before_df)),
                    label,
                )
            else:
                output.append(select_rows(self.table.read_part(label)), label)

    def _revision(self, label: str) -> DataFrame:
        return self.revisions.read_part(label).drop("batch")

    def _revise(self, name: str, diff_df: DataFrame, label: str) -> None:
        table, (removed_df, added_df) = self._warehouse.table(name), _split_diff(
            diff_df
        )
        if removed_df.isEmpty():
            table.append(added_df, label)
        else:
            retained_df = without(
                table.read(), removed_df, self._key_in(name, removed_df)
            )
            table.replace(retained_df.unionByName(added_df), label)

    def _require_untouched(self, name: str, invalidated_df: DataFrame) -> None:
        expected_df = self._outputs[name](invalidated_df)
        key = self._key_in(name, expected_df)
        stored_df = filter_by_keys(self._warehouse.table(name).read(), expected_df, key)
        if changed_row := expected_df.exceptAll(
            stored_df.select(expected_df.columns)
        ).first():
            raise rollback_conflict_error(name, key, changed_row[key])

    def _key_in(self, name: str, df: DataFrame) -> str:
        return self._key if self._key in df.columns else PRIMARY_KEYS[name]


def _diff_rows(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Compute ``exceptAll`` in both directions in one shuffle, marking removed rows ``withdrawn``.

    Rows with a new ``key`` cannot match anything in ``before_df``, so they skip the comparison.
    """
    flagged_df = with_membership(after_df, before_df, key, "_known", reused=True)
    is_new = col(key).isNotNull() & ~col("_known")
    new_df, existing_df = (
        flagged_df.filter(condition).drop("_known") for condition in (is_new, ~is_new)
    )
    signed_df = before_df.withColumn("_surplus", lit(1)).union(
        existing_df.withColumn("_surplus", lit(-1))
    )
    counts_df = signed_df.groupBy(before_df.columns).agg(
        F.sum("_surplus").alias("_surplus")
    )
    withdrawn_flags = array_repeat(col("_surplus") > 0, F.abs("_surplus").cast("int"))
    changed_df = snapshot(
        counts_df.select(
            *before_df.columns, explode(withdrawn_flags).alias("withdrawn")
        )
    )
    return changed_df.union(new_df.withColumn("withdrawn", lit(False)))


def _split_diff(diff_df: DataFrame) -> list[DataFrame]:
    """Split a diff into removed rows and added rows."""
    return [
        diff_df.filter(condition).drop("withdrawn")
        for condition in ("withdrawn", "NOT withdrawn")
    ]


def without(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``excluded_df``, which must be unique on ``key``."""
    return split_by_keys(df, excluded_df, key)[1]


def rollback_conflict_error(
    table_name: str, key: str, value: object
) -> ConfigurationError:
    """Build the error for a decision whose rollback would undo another job's changes."""
    return ConfigurationError(
        f"{key} {value} cannot be judged again: its row in {table_name} has changed since"
    )
