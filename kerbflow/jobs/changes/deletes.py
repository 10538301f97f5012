"""Delete jobs, including foreign key CASCADE and RESTRICT handling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow.jobs.progress import report_rows
from kerbflow.operators.changes import (
    delete_keys,
    delete_unreferenced,
    delete_where,
    referencing_rows,
)
from kerbflow.operators.frames import tagged_union
from kerbflow.schemas import PRIMARY_KEYS
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_table, read_tables
from kerbflow.sources.warehouse import Warehouse

# Maps each parent table to the child table that references it with ON DELETE RESTRICT.
RESTRICTING_CHILD_TABLES = {
    "collector": "waste_collection",
    "client": "waste_collection",
    "waste_type": "waste_collection",
    "processing_plant": "disposal",
}


def collection_delete_cascade(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested collections, cascade to their disposals and return all deleted ids.

    Requests for unknown ids are ignored. The disposals are written first, so a failure between
    the two writes leaves no orphaned rows.
    """
    changes, collections, disposals = read_tables(
        spark, data_dir, "collection_change", "waste_collection", "disposal"
    )
    requested = changes.filter("op = 'DELETE'").select("collection_id").distinct()
    ids_to_delete = snapshot(
        collections.select("collection_id").join(requested, "collection_id")
    )
    warehouse = Warehouse(spark, output_dir)
    deleted = {}
    for name, df in {"disposal": disposals, "waste_collection": collections}.items():
        deletion = delete_keys(df, ids_to_delete, "collection_id")
        warehouse.table(name).replace(deletion.remaining)
        row_id = col(PRIMARY_KEYS[name]).alias("row_id")
        deleted[name] = deletion.deleted.select(row_id, "collection_id")
    return tagged_union(deleted, "table_name")


def delete_restrict(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report whether a foreign key blocks deleting each collector, client, waste type and plant."""

    def count_references(table: str) -> DataFrame:
        parent, child = read_tables(
            spark, data_dir, table, RESTRICTING_CHILD_TABLES[table]
        )
        key = PRIMARY_KEYS[table]
        return referencing_rows(parent, child, key).withColumnRenamed(key, "parent_key")

    counts = tagged_union(
        {table: count_references(table) for table in RESTRICTING_CHILD_TABLES},
        "parent_table",
    )
    return counts.withColumn("blocked", col("referencing_rows") > 0)


def delete_parents(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None,
    table: str,
    condition: Column,
) -> DataFrame:
    """Delete the matching rows of a parent table and return them.

    If any of them is still referenced, the delete fails and nothing is written.
    """
    parent, child = read_tables(spark, data_dir, table, RESTRICTING_CHILD_TABLES[table])
    deletion = delete_unreferenced(parent, condition, child, PRIMARY_KEYS[table])
    Warehouse(spark, output_dir).table(table).replace(deletion.remaining)
    return deletion.deleted


def triple_prune(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    *,
    subject_like: str = "PLASTIC_%",
) -> DataFrame:
    """Delete the triples whose subject matches a LIKE pattern and return the remaining triples.

    In the pattern, ``_`` is a single-character wildcard, not a literal underscore.
    """
    triples = read_table(spark, data_dir, "material_triple")
    remaining = delete_where(triples, col("s").like(subject_like)).remaining
    stored = Warehouse(spark, output_dir).table("material_triple").replace(remaining)
    report_rows(stored, "triples remaining")
    return stored
