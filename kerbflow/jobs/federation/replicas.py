"""Check that two nodes' replicas of a table are consistent, without transferring the rows."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.digests import compare_ranges
from kerbflow.sources.tables import Folders, read_raw_table


def replica_range_check(
    spark: SparkSession,
    data_dir: Folders,
    *,
    local: str = "local_ledger",
    remote: str = "remote_ledger",
    remote_input: str | None = None,
    key: str = "txn_id",
) -> DataFrame:
    """Find where two replicas differ by comparing digests of progressively narrower id ranges.

    Range widths are 65,536, 4,096, 256, 16 and 1, and only mismatched ranges are subdivided.
    Digests cover every column, so they detect changed or swapped amounts that a checksum of the
    ids would miss. Mismatched ranges of width 1 are the ids to repair. The replicas can be any two
    input or stored tables with the same columns, and default to the ledgers. ``remote_input`` is
    an optional directory to read the remote replica from.
    """
    local_df = read_raw_table(spark, data_dir, local)
    return compare_ranges(
        local_df, read_raw_table(spark, remote_input or data_dir, remote), key
    )
