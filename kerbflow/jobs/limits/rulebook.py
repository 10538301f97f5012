"""Read and write the business limits table. Only rules flagged ``Y`` are active."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp

from kerbflow.errors import ConfigurationError
from kerbflow.functions.measures import AMOUNT
from kerbflow.sources.tables import (
    Folders,
    find_table_folder,
    folder_list,
    read_raw_table,
)
from kerbflow.sources.values import values_frame
from kerbflow.sources.warehouse import Warehouse

RULE_TABLE = "business_limits"
DAILY_WEIGHT_RULE = "MAX_DAILY_WEIGHT_PER_COLLECTOR"
DEFAULT_DAILY_WEIGHT = Decimal("100.00")


def set_rule(
    warehouse: Warehouse,
    rule_key: str,
    threshold: Decimal | None,
    *,
    active: bool = True,
) -> DataFrame:
    """Upsert a rule by key and return all rules."""
    if threshold is not None and not _is_valid_amount(threshold):
        raise ConfigurationError(
            f"a threshold must fit {AMOUNT}, and {threshold} does not"
        )
    rules = values_frame(
        warehouse.spark,
        [(rule_key, threshold, "Y" if active else "N")],
        f"rule_key string, threshold {AMOUNT}, active string",
    ).withColumn("created_at", localtimestamp())
    table = warehouse.table(RULE_TABLE)
    if table.exists():
        rules = table.read().filter(col("rule_key") != rule_key).unionByName(rules)
    return table.replace(rules)


def _is_valid_amount(value: Decimal) -> bool:
    return value.is_finite() and abs(value) < 10**8 and value == round(value, 2)


def get_stored_rule(warehouse: Warehouse, rule_key: str) -> tuple[Decimal | None, bool]:
    """Return a rule's threshold and active flag. A rule that is not stored defaults to active."""
    table = warehouse.table(RULE_TABLE)
    if table.exists() and (
        rule := table.read().filter(col("rule_key") == rule_key).first()
    ):
        return rule.threshold, rule.active == "Y"
    return DEFAULT_DAILY_WEIGHT if rule_key == DAILY_WEIGHT_RULE else None, True


def get_or_init_daily_limit(warehouse: Warehouse, data_dir: Folders = ()) -> Column:
    """Return :func:`read_daily_limit` for the warehouse, falling back to the input folders.

    If none of them has a rule table, create one in the warehouse with the default limit.
    """
    folders = [warehouse.folder, *folder_list(data_dir)]
    if not find_table_folder(warehouse.spark, folders, RULE_TABLE):
        set_rule(warehouse, DAILY_WEIGHT_RULE, DEFAULT_DAILY_WEIGHT)
    return read_daily_limit(warehouse.spark, folders)


def read_daily_limit(spark: SparkSession, folders: Folders) -> Column:
    """Return the daily weight limit per collector, or null if the rule is not active.

    Reads the first folder that has a rule table, and falls back to the default if none does.
    """
    if not find_table_folder(spark, folders, RULE_TABLE):
        return lit(DEFAULT_DAILY_WEIGHT).cast(AMOUNT)
    is_active_daily_rule = (col("rule_key") == DAILY_WEIGHT_RULE) & (
        col("active") == "Y"
    )
    rule = (
        read_raw_table(spark, folders, RULE_TABLE).filter(is_active_daily_rule).first()
    )
    return lit(rule.threshold if rule else None).cast(AMOUNT)
