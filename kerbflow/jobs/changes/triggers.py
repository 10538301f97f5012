"""Statement-level triggers: aggregate limit checks before a write, and side effects after it.

Limits are checked against the table state after the whole statement, so row order does not matter,
and every matched row of a day or plant over its limit counts as a violation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, localtimestamp

from kerbflow.functions.measures import total
from kerbflow.jobs.audit.trail import AUDIT_KEY
from kerbflow.jobs.limits.business import COLLECTOR_DAY_KEY, compute_daily_totals
from kerbflow.jobs.limits.rulebook import DAILY_WEIGHT_RULE, read_daily_limit
from kerbflow.jobs.limits.vehicle import SHIFT_KEY, compute_shift_totals
from kerbflow.jobs.quality.core_constraints import parent_flag_name
from kerbflow.jobs.views import NODE_DISPOSALS_TABLE
from kerbflow.operators.changes import delete_keys, update_from
from kerbflow.operators.constraints import Check
from kerbflow.operators.joins import lookup
from kerbflow.operators.pruning import prune_by_key_ranges
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.tables import Folders, read_table, read_tables
from kerbflow.sources.warehouse import Table, Warehouse

NODE_AUDIT_TABLE = "node_disposal_audit"
# Weight that a new disposal deducts from its plant's capacity. Stored with the matched rows.
CHARGED_WEIGHT_COLUMN = "charged_weight"
# Maps (table, operation) to the other table that its trigger modifies.
TRIGGER_TARGETS = {
    ("disposal", "INSERT"): "processing_plant",
    ("waste_collection", "DELETE"): "disposal",
}

_EXCEEDS_LIMIT_COLUMN = "_exceeds_limit"


def with_limit_checks(
    table: str,
    operation: str,
    new_df: DataFrame,
    after_df: DataFrame,
    data_dirs: Folders,
) -> tuple[DataFrame, list[Check]]:
    """Return ``new_df`` flagged for limit violations in ``after_df``, and the checks to apply."""
    spark = new_df.sparkSession
    if table == "waste_collection":
        totals = compute_shift_totals(
            prune_by_key_ranges(after_df, new_df, "date_collected")
        )
        vehicles = read_table(spark, data_dirs, "collector").select(
            "collector_id", "vehicle_capacity"
        )
        violations = totals.join(vehicles, "collector_id").filter(
            "stored_total > vehicle_capacity"
        )
        return _flag_limit_violations(
            new_df, violations.select(*SHIFT_KEY), "vehicle_capacity"
        )
    if table == "collection_fragment":
        totals = compute_daily_totals(
            prune_by_key_ranges(after_df, new_df, "collection_date")
        )
        violations = totals.filter(
            col("stored_total") > read_daily_limit(spark, data_dirs)
        )
        return _flag_limit_violations(
            new_df, violations.select(*COLLECTOR_DAY_KEY), DAILY_WEIGHT_RULE
        )
    if (table, operation) == ("disposal", "INSERT"):
        collections, plants = read_tables(
            spark, data_dirs, "waste_collection", "processing_plant"
        )
        parent_flag = parent_flag_name("waste_collection")
        weights = prune_by_key_ranges(collections, new_df, "collection_id").selectExpr(
            "collection_id",
            f"weight AS {CHARGED_WEIGHT_COLUMN}",
            f"true AS {parent_flag}",
        )
        enriched_df = snapshot(
            lookup(new_df, weights, "collection_id", "left").fillna(
                {parent_flag: False}
            )
        )
        violations = _compute_remaining_capacities(plants, enriched_df).filter(
            "capacity <= 0"
        )
        return _flag_limit_violations(
            enriched_df, violations.select("plant_id"), "plant_capacity"
        )
    return new_df, []


def run_after_triggers(
    warehouse: Warehouse, table: str, operation: str, matched_df: DataFrame, label: str
) -> None:
    """Run the AFTER triggers of an applied statement. Idempotent for a given ``label``."""
    trigger_target = TRIGGER_TARGETS.get((table, operation))
    if trigger_target == "processing_plant":
        _deduct_plant_capacity(warehouse.table(trigger_target), matched_df, label)
    elif trigger_target == "disposal":
        _cascade_delete(warehouse.table(trigger_target), matched_df, label)
    elif table == NODE_DISPOSALS_TABLE:
        _append_audit_entry(warehouse, operation, matched_df, label)


def _flag_limit_violations(
    df: DataFrame, violating_keys: DataFrame, rule: str
) -> tuple[DataFrame, list[Check]]:
    flagged_keys = snapshot(violating_keys.withColumn(_EXCEEDS_LIMIT_COLUMN, lit(True)))
    return lookup(df, flagged_keys, violating_keys.columns, "left"), [
        Check(rule, f"{_EXCEEDS_LIMIT_COLUMN} IS NULL")
    ]


def _compute_remaining_capacities(plants: DataFrame, disposals: DataFrame) -> DataFrame:
    deductions = disposals.groupBy("plant_id").agg(
        total(CHARGED_WEIGHT_COLUMN).alias(CHARGED_WEIGHT_COLUMN)
    )
    remaining_expr = f"capacity - coalesce({CHARGED_WEIGHT_COLUMN}, 0) AS capacity"
    return plants.join(deductions, "plant_id").selectExpr("plant_id", remaining_expr)


def _deduct_plant_capacity(plants: Table, disposals: DataFrame, label: str) -> None:
    plants_df = plants.read()
    plants.replace(
        update_from(
            plants_df, _compute_remaining_capacities(plants_df, disposals), "plant_id"
        ),
        label,
    )


def _cascade_delete(disposals: Table, collections: DataFrame, label: str) -> None:
    remaining_df, orphaned_df = delete_keys(
        disposals.read(), collections, "collection_id"
    )
    if not orphaned_df.isEmpty():
        disposals.replace(remaining_df, label)


def _append_audit_entry(
    warehouse: Warehouse, operation: str, matched_df: DataFrame, label: str
) -> None:
    audit_table = warehouse.table(NODE_AUDIT_TABLE)
    rows_affected = matched_df.count()
    row_count_delta = (
        rows_affected * {"INSERT": 1, "UPDATE": 0, "DELETE": -1}[operation]
    )
    audit_columns = (
        lit(len(audit_table.labels()) + 1).cast("bigint").alias("audit_id"),
        (count("*") - row_count_delta).alias("bef_total"),
        count("*").alias("aft_total"),
        localtimestamp().alias("changed_at"),
        lit(AUDIT_KEY).alias("key_col"),
        lit(operation).alias("operation_type"),
        lit(rows_affected).cast("bigint").alias("rows_affected"),
    )
    audit_table.append(
        warehouse.table(NODE_DISPOSALS_TABLE).read().agg(*audit_columns), label
    )
