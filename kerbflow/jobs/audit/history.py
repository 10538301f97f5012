"""Version history (SCD Type 2) of the node disposal table, built from its change log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from kerbflow.jobs.views import NODE_DISPOSAL_COLUMNS
from kerbflow.operators.ordering import with_count_and_next
from kerbflow.sources.tables import Folders, read_table
from kerbflow.sources.warehouse import Warehouse

HISTORY_TABLE = "disposal_history"


def disposal_version_history(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Build row versions with validity periods from the disposal log and store them for auditing.

    Every log row except a delete opens a version, even if it is unaudited or changes nothing. The
    disposal's next log row closes it, and ``ended_by`` records that operation. Timestamps are used
    as logged. Open versions form the current table; use ``as-of`` for point-in-time queries.
    """
    log = read_table(spark, data_dir, "disposal_log").filter("disposal_id IS NOT NULL")
    opens_version = col("op") != "DELETE"
    entries = with_count_and_next(
        log.drop("statement_id").distinct(),
        "disposal_id",
        "log_id",
        counted=opens_version,
        shown=struct("changed_at", "op"),
        like=log,
    )
    versions = entries.filter(opens_version).selectExpr(
        "disposal_id",
        "int(so_far) AS version_no",
        "log_id",
        *NODE_DISPOSAL_COLUMNS[1:],
        "audited",
        "changed_at AS valid_from",
        "next.changed_at AS valid_to",
        "next.op AS ended_by",
    )
    return Warehouse(spark, output_dir).table(HISTORY_TABLE).replace(versions)


def disposals_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions valid at a timezone-naive timestamp. ``valid_to`` is exclusive."""
    as_of = lit(timestamp.isoformat()).cast("timestamp_ntz")
    is_expired = (col("valid_to") <= as_of).eqNullSafe(True)
    valid_versions = history.filter((col("valid_from") <= as_of) & ~is_expired)
    return valid_versions.select(*NODE_DISPOSAL_COLUMNS, "version_no")
