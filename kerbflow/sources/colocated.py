"""Parent and child tables with identical bucketing, so they join without a shuffle.

Both are bucketed, sorted tables in the session catalog, partitioned by fragment. Each bucket is
read by a single task, so hot keys are stored separately to avoid skew: their child rows are
written unbucketed and joined to their few parent rows with a lookup join.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from kerbflow.errors import ConfigurationError
from kerbflow.operators.frames import union_all
from kerbflow.operators.joins import lookup
from kerbflow.operators.skew import find_hot_keys, split_by_hot_keys
from kerbflow.sources import filesystem
from kerbflow.sources.values import values_frame
from kerbflow.sources.warehouse import Warehouse, run_concurrently

_LAYOUT_SCHEMA = "part string, table_name string, columns string, buckets int"


class ColocatedTables:
    """A parent table unique on ``key`` and its child table, both partitioned by ``fragment``.

    Layout metadata is stored with the data, so later sessions can read it without a metastore.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: str, fragment: str):
        self._spark = warehouse.spark
        self._folder = filesystem.qualify_path(
            warehouse.spark, f"{warehouse.folder}/{name}"
        )
        self._layout = warehouse.table(f"{name}_layout")
        self._name = name
        self._key = key
        self._fragment = fragment

    def replace(
        self, parent_df: DataFrame, child_df: DataFrame, num_buckets: int
    ) -> None:
        """Overwrite both tables. Readers see the previous versions until both writes complete."""
        keys = [self._key]
        if (
            num_buckets < 1
            or parent_df.select(keys).dtypes != child_df.select(keys).dtypes
        ):
            raise ConfigurationError(
                f"co-location needs buckets, and one type of {self._key}"
            )
        parts = {"parent": parent_df, "child": child_df}
        if hot_keys := find_hot_keys(child_df, keys):
            for part, df in list(parts.items()):
                parts[f"hot_{part}"], parts[part] = split_by_hot_keys(
                    df, keys, hot_keys
                )
        writes = [
            partial(self._write, part, df, num_buckets) for part, df in parts.items()
        ]
        self._layout.replace(
            values_frame(
                self._spark, run_concurrently(self._spark, writes), _LAYOUT_SCHEMA
            )
        )

    def read(self, part: str) -> DataFrame:
        """Read the ``parent`` or ``child`` table. Filtering on one key prunes to one bucket."""
        return union_all(
            df for name, df in self._parts().items() if name.endswith(part)
        )

    def joined(self, how: str = "inner", fragment: str | None = None) -> DataFrame:
        """Join child rows to their parents with an inner, left, left_semi or left_anti join.

        If ``fragment`` is given, all other partitions are pruned.
        """
        parts = self._parts()
        for name, df in parts.items():
            df = df if fragment is None else df.filter(col(self._fragment) == fragment)
            parts[name] = df.drop(self._fragment) if name.endswith("parent") else df
        joined_df = parts["child"].join(parts["parent"].hint("merge"), self._key, how)
        if "hot_child" not in parts:
            return joined_df
        return joined_df.unionByName(
            lookup(parts["hot_child"], parts["hot_parent"], self._key, how)
        )

    def _write(self, part: str, df: DataFrame, num_buckets: int) -> tuple:
        table_name = f"{self._name}_{part}_{uuid.uuid4().hex[:12]}"
        if part.startswith("hot"):
            writer, num_buckets = df.write, None
        else:
            # Repartition to match the bucketing, so each bucket is written as one sorted file.
            writer = df.repartition(num_buckets, self._key).write
            writer = writer.bucketBy(num_buckets, self._key).sortBy(self._key)
        path = f"{self._folder}/{table_name}"
        writer.saveAsTable(table_name, "parquet", partitionBy=self._fragment, path=path)
        return part, table_name, df.schema.toNullable().toDDL(), num_buckets

    def _parts(self) -> dict[str, DataFrame]:
        return {
            layout.part: self._attached(layout)
            for layout in self._layout.read().collect()
        }

    def _attached(self, layout: Row) -> DataFrame:
        if not self._spark.catalog.tableExists(layout.table_name):
            key, num_buckets = self._key, layout.buckets
            bucket_clause = (
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
            )
            self._spark.sql(
                f"""CREATE TABLE {layout.table_name} ({layout.columns}) USING parquet
                PARTITIONED BY ({self._fragment}) {bucket_clause if num_buckets else ""} LOCATION :path""",
                {"path": f"{self._folder}/{layout.table_name}"},
            )
            self._spark.catalog.recoverPartitions(layout.table_name)
        return self._spark.table(layout.table_name)
