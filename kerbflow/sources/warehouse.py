"""Output tables with atomic writes, so that an interrupted job never exposes partial data.

Each write goes to a new Parquet directory under the table and is committed only once Spark writes
its success marker. A table consists of its latest committed replacement plus all committed appends
after it. Files are never overwritten, so a job can read the table it is replacing. Each table
supports one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from kerbflow.errors import MissingTableError, SchemaMismatchError
from kerbflow.sources import filesystem
from kerbflow.sources.scratch import scratch_folder

T = TypeVar("T")

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_WRITE_FOLDER = re.compile(r"(\d+)-(replace\d*|append)-(\w+)-[0-9a-f]+")
_CONCURRENT_JOBS = 8


class _Write(NamedTuple):
    number: int
    mode: str
    label: str
    folder: str


def _get_active_writes(writes: list[_Write]) -> list[_Write]:
    """Return the writes not yet superseded. Mode ``replace<N>`` replaces only writes from N on."""
    active: list[_Write] = []
    for write in writes:
        if write.mode != "append":
            first_replaced = int(write.mode.removeprefix("replace") or 0)
            active = [prior for prior in active if prior.number < first_replaced]
        active.append(write)
    return active


class Table:
    """A table stored as a sequence of atomic Parquet writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schemas: dict[str, StructType] = {}
        self._own_writes: set[_Write] = set()

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._writes())

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [write.label for write in self._writes()]

    def part_count(self) -> int:
        """Return the number of active writes."""
        return len(_get_active_writes(self._writes()))

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self._read(_get_active_writes(self._writes()))

    def read_part(self, label: str) -> DataFrame:
        """Read the rows written with ``label``."""
        return self._read([write for write in self._writes() if write.label == label])

    def last_row(self, sort_key: Column) -> Row | None:
        """Return the last row by ``sort_key``. Assumes appends are in order to skip a full scan."""
        for write in reversed(_get_active_writes(self._writes())):
            if row := self._read([write]).orderBy(sort_key.desc()).first():
                return row
        return None

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table with ``rows`` and return the stored rows. Idempotent per label."""
        return self._write(rows, "replace", label)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` to the table and return them as stored. Idempotent per label."""
        return self._write(rows, "append", label)

    def combine_newest(self, compact: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the newest parts into one, stopping at a part over twice their combined size.

        This limits write amplification: regardless of table size, a row is rewritten only when
        its part grows by half.
        """
        parts = _get_active_writes(self._writes())
        sizes = [
            filesystem.size(self.spark, f"{self.path}/{part.folder}") for part in parts
        ]
        start = max(0, len(parts) - 2)
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        # Replace everything after the last retained part, which also covers any writes that the
        # compacted parts had superseded.
        mode = f"replace{parts[start - 1].number + 1}" if start else "replace"
        self._write(compact(self._read(parts[start:])), mode, None)

    def remove_own_superseded(self, spared_label: str) -> None:
        """Delete this instance's superseded writes and their labels, except ``spared_label``."""
        for write in self._own_writes - set(_get_active_writes(self._writes())):
            if write.label != spared_label:
                filesystem.remove(self.spark, f"{self.path}/{write.folder}")
                self._own_writes.remove(write)

    def _write(self, rows: DataFrame, mode: str, label: str | None) -> DataFrame:
        writes = self._writes()
        if already_committed := [write for write in writes if write.label == label]:
            return self._read(already_committed)
        if mode == "append" and writes:
            if mismatches := set(rows.dtypes) ^ set(self._read(writes[-1:]).dtypes):
                raise SchemaMismatchError(
                    f"the rows differ from {self.path} in {sorted(mismatches)}"
                )
        sequence_number = writes[-1].number + 1 if writes else 1
        label = label or f"write{sequence_number}"
        folder = f"{sequence_number:06d}-{mode}-{label}-{uuid.uuid4().hex[:12]}"
        if not _WRITE_FOLDER.fullmatch(folder):
            raise ValueError(
                f"a label may hold only letters, digits and underscores: {label!r}"
            )
        rows.write.option(_SUCCESS_MARKER_OPTION, "true").parquet(
            f"{self.path}/{folder}"
        )
        self._schemas[folder] = rows.schema
        self._own_writes.add(new_write := _Write(sequence_number, mode, label, folder))
        return self._read([new_write])

    def _writes(self) -> list[_Write]:
        markers = filesystem.glob_paths(self.spark, self.path, f"*/{_SUCCESS_MARKER}")
        matches = (_WRITE_FOLDER.fullmatch(marker.split("/")[0]) for marker in markers)
        return sorted(_Write(int(m[1]), m[2], m[3], m[0]) for m in matches if m)

    def _read(self, writes: list[_Write]) -> DataFrame:
        if not writes:
            raise MissingTableError(f"no completed write in {self.path}")
        reader = self.spark.read
        if schema := self._schemas.get(writes[0].folder):
            reader = reader.schema(schema)
        rows = reader.parquet(
            *(f"{filesystem.literal(self.path)}/{w.folder}" for w in writes)
        )
        self._schemas[writes[0].folder] = schema or rows.schema
        return rows


class Warehouse:
    """A directory of stored tables. Defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else scratch_folder(spark, "output")
        )
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return self._tables.setdefault(name, Table(self.spark, f"{self.folder}/{name}"))

    def table_names(self) -> list[str]:
        """Return the names of tables with at least one committed write."""
        markers = filesystem.glob_paths(
            self.spark, self.folder, f"*/[0-9]*/{_SUCCESS_MARKER}"
        )
        return sorted({marker.split("/")[0] for marker in markers})

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace tables concurrently and return their stored rows. Atomic only per table."""
        writes = [
            partial(self.table(name).replace, rows) for name, rows in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not idle the cluster."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
