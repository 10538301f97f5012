"""Load a collection and its disposals as one atomic unit."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, least, when

from kerbflow.errors import verify
from kerbflow.jobs.views import get_inserted_disposals
from kerbflow.operators.constraints import violates_any
from kerbflow.operators.frames import count_rows_per_key, tagged_union
from kerbflow.operators.joins import lookup
from kerbflow.rules import NODE_DISPOSAL_CHECKS, PICKUP_CHECKS
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_tables
from kerbflow.sources.warehouse import Warehouse, run_concurrently

_CHECKS = {"collection": PICKUP_CHECKS, "disposal": NODE_DISPOSAL_CHECKS}


def paired_load_all_or_nothing(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Load each collection and its disposals as an all-or-nothing unit across both tables.

    A unit with any invalid row is rolled back, and one with rows for only one table is incomplete.
    Their rows, and rows without a collection id, are quarantined. Returns each unit's outcome.
    """
    pickups, disposal_log = read_tables(
        spark, data_dir, "collection_fragment", "disposal_log"
    )
    inputs = {
        "collection": pickups,
        "disposal": snapshot(get_inserted_disposals(disposal_log)),
    }
    warehouse = Warehouse(spark, output_dir)
    units = warehouse.table("load_unit").replace(_validate_load_units(inputs))
    join_tasks = [partial(_with_outcome, df, units) for df in inputs.values()]
    outputs = {}
    for name, validated in zip(inputs, run_concurrently(spark, join_tasks)):
        outputs[f"node_{name}"] = validated.filter("outcome = 'committed'").drop(
            "outcome"
        )
        outputs[f"node_{name}_quarantine"] = validated.filter("outcome <> 'committed'")
    stored_tables = warehouse.replace_all(outputs)
    loaded_counts = count_rows_per_key(
        {name: stored_tables[f"node_{name}"] for name in inputs}, "collection_id"
    )
    verify(
        loaded_counts.filter(least(*inputs) == 0).isEmpty(),
        "the two tables hold different units",
    )
    return units


def _with_outcome(rows: DataFrame, units: DataFrame) -> DataFrame:
    joined = lookup(
        rows, units.select("collection_id", "outcome"), "collection_id", "left"
    )
    return snapshot(
        joined.select(*rows.columns, "outcome").fillna({"outcome": "missing_id"})
    )


def _validate_load_units(inputs: dict[str, DataFrame]) -> DataFrame:
    flagged = {
        name: df.select("collection_id", violates_any(_CHECKS[name]).alias("bad"))
        for name, df in inputs.items()
    }
    counts = {f"{name}_rows": count_if(col("side") == name) for name in inputs}
    outcome = (
        when(bool_or("bad"), "rolled_back")
        .when(least(*counts.values()) == 0, "incomplete")
        .otherwise("committed")
    )
    return (
        tagged_union(flagged, "side")
        .filter("collection_id IS NOT NULL")
        .groupBy("collection_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            outcome.alias("outcome"),
        )
    )
