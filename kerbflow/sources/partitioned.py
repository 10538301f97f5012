"""A partitioned table that rewrites only the partitions affected by a change.

In-place overwrites are not atomic across partitions: a failure could duplicate or lose a row that
moves between them. New data is therefore written to a new directory, and a small manifest maps
each partition to its location, like ``ALTER TABLE ... SET LOCATION`` in a metastore. Writing the
manifest commits the change atomically.
"""

import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from kerbflow.errors import ConstraintViolationError
from kerbflow.sources import filesystem
from kerbflow.sources.values import values_frame
from kerbflow.sources.warehouse import Warehouse

_LOCATION_SCHEMA = "value string, location string"
_VERSION_FIELD = StructField("version", StringType())
# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A versioned table partitioned by the non-null, low-cardinality column ``partition_col``.

    Partitions are identified by their string value. Every version remains readable by its label.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, partition_col: str
    ):
        self._spark = warehouse.spark
        self._folder = f"{warehouse.folder}/{name}"
        self._locations = warehouse.table(f"{name}_location")
        self._schema = schema
        self._partition = partition_col

    def labels(self) -> list[str]:
        """Return the table's version labels, oldest first."""
        return self._locations.labels()

    def locations(self, label: str | None = None) -> dict[str, str]:
        """Map each partition to its relative path in version ``label`` (latest by default)."""
        if not self._locations.exists():
            return {}
        manifest = self._locations.read_part(label) if label else self._locations.read()
        return dict(manifest.collect())

    def read(
        self, label: str | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        """Read all partitions, or those in ``only``. Partition filters also prune the scan."""
        paths = [
            filesystem.literal(f"{self._folder}/{location}")
            for partition, location in self.locations(label).items()
            if only is None or partition in only
        ]
        if not paths:
            return values_frame(self._spark, [], self._schema.toNullable().toDDL())
        reader = self._spark.read.schema(StructType([*self._schema, _VERSION_FIELD]))
        return (
            reader.option("basePath", self._folder)
            .parquet(*paths)
            .select(self._schema.names)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df`` as strings."""
        values = df.select(col(self._partition).cast("string")).distinct()
        return {value for (value,) in values.collect()}

    def rewrite(self, partitions: Collection[str], df: DataFrame, label: str) -> None:
        """Overwrite the partitions present in ``df`` and drop any others in ``partitions``."""
        version = f"{_VERSION_FIELD.name}={uuid.uuid4().hex[:12]}"
        path = f"{self._folder}/{version}"
        # Rebalance to write one file per small partition and split large ones across tasks.
        df.hint("rebalance", self._partition).write.partitionBy(
            self._partition
        ).parquet(path)
        names = filesystem.glob_paths(self._spark, path, f"{self._partition}=*")
        written = {
            unquote(name.partition("=")[2]): f"{version}/{name}" for name in names
        }
        if _NULL_PARTITION in written:
            raise ConstraintViolationError(
                f"a row without a {self._partition} cannot be stored"
            )
        retained = {
            value: loc
            for value, loc in self.locations().items()
            if value not in partitions
        }
        manifest = values_frame(
            self._spark, (retained | written).items(), _LOCATION_SCHEMA
        )
        self._locations.replace(manifest.coalesce(1), label)
