"""Report session activity and held or waiting lock requests for each snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc_nulls_first,
    explode,
    when,
)

from kerbflow.sources.tables import Folders, read_table


def lock_entries(sessions: DataFrame) -> DataFrame:
    """Explode ``lock_list`` into one ``entry`` struct per row, keeping the session columns."""
    entries = sessions.withColumn("entry", explode("lock_list")).drop("lock_list")
    return entries.filter("entry IS NOT NULL")


def active_sessions(
    spark: SparkSession,
    data_dir: Folders,
    *,
    statement_like: str = "%UPDATE collection_a%",
) -> DataFrame:
    """Return the non-idle sessions of each snapshot, longest running first.

    ``updating_fragment`` flags active sessions whose statement matches the LIKE pattern.
    """
    duration_seconds = (col("captured_at") - col("query_start")).cast("decimal(19,6)")
    is_updating = (col("session_state") == "active") & col("query_text").like(
        statement_like
    )
    return (
        read_table(spark, data_dir, "session_snapshot")
        .filter("session_state <> 'idle'")
        .select(
            "snapshot_id",
            "pid",
            "usename",
            "application_name",
            "session_state",
            "query_text",
            (duration_seconds * 1_000_000).cast("bigint").alias("duration_us"),
            is_updating.eqNullSafe(True).alias("updating_fragment"),
        )
        .orderBy("snapshot_id", desc_nulls_first("duration_us"), "pid")
    )


def lock_requests(
    spark: SparkSession, data_dir: Folders, *, table: str = "local_transactions"
) -> DataFrame:
    """List each lock request as waiting or held, with an extra row if it targets ``table``."""
    state = when(~col("entry.is_granted"), "waiting").otherwise("held")
    on_table = when(col("entry.relation_name") == table, "on_table")
    return lock_entries(read_table(spark, data_dir, "session_snapshot")).select(
        explode(array_compact(array(state, on_table))).alias("listing"),
        "snapshot_id",
        "pid",
        "entry.locktype",
        "entry.relation_name",
        "entry.page_no",
        "entry.tuple_no",
        "entry.virtualtransaction",
        "entry.lock_mode",
        "entry.is_granted",
    )
