"""Keys, generated columns and constraints for DML statements on node tables.

These tables may contain rows that were never validated. A statement is therefore validated only on
the columns it sets, so it can fix one violation in a row that still has others.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import localtimestamp, monotonically_increasing_id

from kerbflow.functions.fragments import assign_node
from kerbflow.functions.measures import or_zero
from kerbflow.jobs.views import NODE_DISPOSALS_TABLE
from kerbflow.operators.constraints import Check, not_null, find_duplicate_keys
from kerbflow.operators.joins import with_match_flag
from kerbflow.operators.ordering import with_row_number
from kerbflow.rules import NODE_DISPOSAL_CHECKS, PICKUP_CHECKS
from kerbflow.sources.scratch import snapshot

PICKUPS_TABLE = "collection_fragment"
TRIPLES_TABLE = "material_triple"
NODE_KEYS = {
    PICKUPS_TABLE: "collection_id",
    NODE_DISPOSALS_TABLE: "disposal_id",
    TRIPLES_TABLE: None,
}

_SERIAL_COLUMNS = {PICKUPS_TABLE: "arrival_no", NODE_DISPOSALS_TABLE: "disposal_id"}
_REQUIRED_PICKUP_COLUMNS = ("arrival_no", "node", "received_at", "collection_id")
# Each condition must start with the name of the single column it validates.
_CHECKS = {
    PICKUPS_TABLE: (*map(not_null, _REQUIRED_PICKUP_COLUMNS), *PICKUP_CHECKS),
    NODE_DISPOSALS_TABLE: (not_null("disposal_id"), *NODE_DISPOSAL_CHECKS),
    TRIPLES_TABLE: (),
}


def with_generated_columns(table: str, df: DataFrame, existing: DataFrame) -> DataFrame:
    """Add missing generated columns: auto-increment ids, and a pickup's node and received time."""
    if (
        serial_column := _SERIAL_COLUMNS.get(table)
    ) and serial_column not in df.columns:
        max_id = existing.agg(or_zero(F.max(serial_column))).first()[0]
        # Add a unique tiebreaker so that many identical rows can be numbered across several tasks.
        tagged = snapshot(df.withColumn("_tag", monotonically_increasing_id()))
        df = with_row_number(tagged, tagged.columns, serial_column, after=max_id).drop(
            "_tag"
        )
    if table == PICKUPS_TABLE and "collection_id" in df.columns:
        generated = {"node": assign_node(), "received_at": localtimestamp()}
        df = df.withColumns({n: v for n, v in generated.items() if n not in df.columns})
    return df


def with_node_checks(
    table: str, df: DataFrame, full_table: DataFrame, columns: Collection[str]
) -> tuple[DataFrame, list[Check]]:
    """Return ``df`` with any flags needed for validation, and the checks on ``columns``.

    If ``columns`` includes the primary key, its uniqueness is checked against ``full_table``.
    """
    checks = [
        check for check in _CHECKS[table] if check.condition.split()[0] in columns
    ]
    if (key := NODE_KEYS[table]) in columns:
        df = with_match_flag(
            df, find_duplicate_keys(full_table, key), key, "_repeats_key"
        )
        checks.append(Check(f"pk_{key}", "NOT _repeats_key"))
    return df, checks
