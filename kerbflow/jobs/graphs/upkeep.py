"""Incremental maintenance of the stored is-a transitive closure as facts are added and deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbflow.jobs.graphs.inference import IS_A
from kerbflow.operators.closure import closure_changes
from kerbflow.operators.graph import transitive_closure
from kerbflow.sources.incremental import UpsertTable, batch_label
from kerbflow.sources.pins import pin_inputs
from kerbflow.sources.scratch import temporary_snapshots
from kerbflow.sources.tables import Folders, read_table
from kerbflow.sources.warehouse import Warehouse

# Known misspellings of the isA predicate in the triple store.
MISSPELT_IS_A = ("isa", "IsA")

_PAIR_KEY = ("material", "inferred_category")


class TransitiveClosureStore:
    """Persisted transitive closure of the facts, with the shortest path length for each pair.

    Base facts are stored as single-step pairs, so they are always consistent with the closure. A
    refresh appends only the changed pairs. An interrupted refresh is completed by the next one.
    """

    def __init__(self, warehouse: Warehouse):
        self.changes = warehouse.table("inference_change")
        self._pairs = UpsertTable(warehouse.table("inference_pair"), _PAIR_KEY)
        self._spark = warehouse.spark

    def open_with(self, facts: DataFrame) -> None:
        """Build the initial closure from the ``(s, o)`` facts if the table does not exist."""
        if not self._pairs.table.exists():
            with temporary_snapshots(self._spark):
                self._pairs.open_with(
                    transitive_closure(_to_edges(facts)).toDF(*_PAIR_KEY, "min_steps")
                )

    def pairs(self) -> DataFrame:
        """Return the current closure as ``(material, inferred_category, min_steps)``."""
        return self._pairs.read().filter("min_steps IS NOT NULL")

    def facts(self) -> DataFrame:
        """Return the current base facts as ``(s, o)``."""
        return self.pairs().filter("min_steps = 1").select(*_PAIR_KEY).toDF("s", "o")

    def refresh(
        self,
        label: str,
        added: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> DataFrame:
        """Apply deletes and then inserts of ``(s, o)`` facts, and return the changed pairs.

        Idempotent per ``label``. Facts with a null term, deletes of missing facts and inserts of
        existing facts are ignored.
        """
        self._catch_up()
        if label not in (labels := self.changes.labels()):
            empty_df = self.facts().limit(0)
            edge_changes = (
                _to_edges(empty_df if facts is None else facts)
                for facts in (added, deleted)
            )
            with temporary_snapshots(self._spark):
                changed_pairs = closure_changes(
                    self.pairs().toDF("src", "dst", "steps"), *edge_changes
                )
                change_batch = changed_pairs.select(lit(len(labels) + 1), "*")
                columns = ("change_no", *_PAIR_KEY, "steps_before", "steps_after")
                self.changes.append(change_batch.toDF(*columns), label)
            self._catch_up()
        return self.changes.read_part(label)

    def _catch_up(self) -> None:
        labels = self.changes.labels()
        if labels and batch_label(len(labels)) not in self._pairs.table.labels():
            latest_changes = self.changes.read_part(labels[-1])
            self._pairs.add(
                latest_changes.selectExpr(*_PAIR_KEY, "steps_after AS min_steps"),
                len(labels),
            )


def closure_refresh(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Store the is-a transitive closure, then apply two incremental updates.

    The first inserts the facts with a misspelt predicate. The second deletes plastic subtype facts,
    whose subject is PLASTIC plus a non-empty suffix. Returns the pairs that each update inserts,
    deletes or changes, with their path length before and after (null if there is no path).
    """
    triples = read_table(spark, data_dir, "material_triple")
    warehouse = Warehouse(spark, output_dir)
    pin_inputs(warehouse.table("inference_input"), {"material_triple": triples})
    store = TransitiveClosureStore(warehouse)
    store.open_with(triples.filter(col("p") == IS_A))
    insert_changes = store.refresh(
        "respelt", added=triples.filter(col("p").isin(*MISSPELT_IS_A))
    )
    delete_changes = store.refresh(
        "pruned", deleted=store.facts().filter("s LIKE 'PLASTIC_%'")
    )
    return insert_changes.unionByName(delete_changes)


def _to_edges(facts: DataFrame) -> DataFrame:
    return facts.selectExpr("s AS src", "o AS dst")
