"""Row count metrics that a job logs alongside its result."""

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger("kerbflow")


def report_rows(df: DataFrame, description: str) -> int:
    """Log the row count with the given description and return the count."""
    count = df.count()
    logger.info("%s: %d", description, count)
    return count
