"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kerbflow.errors import ConfigurationError
from kerbflow.session import is_single_process
from kerbflow.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Dictionary encoding has an unbounded compression ratio on repetitive data. Snappy alone does not,
# so a snapshot's size on disk bounds the memory needed to broadcast it.
_SNAPSHOT_FORMAT = {"parquet.enable.dictionary": "false", "compression": "snappy"}
_SNAPSHOT_FILE = re.compile(r"/kerbflow-[^/]+/snapshot-[0-9a-f]{32}/[^/]+$")

_temporary_snapshots: ContextVar[list[str] | None] = ContextVar(
    "temporary_snapshots", default=None
)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbflow-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_folder(spark)}/kerbflow-{app_id}/{prefix}-{uuid.uuid4().hex}"


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet and return a DataFrame that reads it back.

    This truncates the lineage like a reliable checkpoint. Parquet also gives downstream steps
    size statistics, column pruning and predicate pushdown.
    """
    return _write_and_reload(rows, _snapshot_folder(rows.sparkSession))


class IterationSnapshots:
    """Snapshots for a loop in which each iteration depends only on the previous one."""

    def __init__(self):
        self._own_folder: str | None = None

    def keep(self, rows: DataFrame) -> DataFrame:
        """Take a :func:`snapshot` and delete this instance's previous one."""
        previous_path, self._own_folder = self._own_folder, _snapshot_folder(
            rows.sparkSession
        )
        snapshot_df = _write_and_reload(rows, self._own_folder)
        if previous_path:
            filesystem.remove(rows.sparkSession, previous_path)
        return snapshot_df


class AppendOnlySnapshot:
    """Rows accumulated across iterations. Parts are written once and read in a single scan."""

    def __init__(self):
        self._folders: list[str] = []

    def add(self, rows: DataFrame) -> DataFrame:
        """Append rows with the same schema and return all accumulated rows."""
        spark = rows.sparkSession
        self._folders.append(_snapshot_folder(spark))
        schema = _write_and_reload(rows, self._folders[-1]).schema
        return spark.read.schema(schema).parquet(
            *map(filesystem.literal, self._folders)
        )


def _snapshot_folder(spark: SparkSession) -> str:
    path = scratch_folder(spark, "snapshot")
    if (snapshot_paths := _temporary_snapshots.get()) is not None:
        snapshot_paths.append(path)
    return path


def is_snapshot_file(path: str) -> bool:
    """Return whether a file belongs to a :func:`snapshot`."""
    return bool(_SNAPSHOT_FILE.search(path))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_SNAPSHOT_FORMAT).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(filesystem.literal(path))


@contextmanager
def temporary_snapshot(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a :func:`snapshot` that is deleted on exit."""
    path = scratch_folder(rows.sparkSession, "snapshot")
    try:
        yield _write_and_reload(rows, path)
    finally:
        filesystem.remove(rows.sparkSession, path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as it finishes.

    Otherwise they remain until garbage collection. With eager cleanup, a job that snapshots every
    step needs only enough disk for its largest step rather than for all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def temporary_snapshots(spark: SparkSession) -> Iterator[None]:
    """Track the snapshots created in this context and delete only those on exit."""
    snapshot_paths: list[str] = []
    token = _temporary_snapshots.set(snapshot_paths)
    try:
        yield
    finally:
        _temporary_snapshots.reset(token)
        for path in snapshot_paths:
            filesystem.remove(spark, path)
