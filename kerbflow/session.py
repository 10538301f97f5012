"""SparkSession factory with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.app.name": "kerbflow",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Graph iterations and micro-batches reuse more codegen stages than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.config(map={**_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
