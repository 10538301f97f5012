"""Persisted Bloom filters on a table's integer key, to check small batches without a full scan.

There is one filter per Parquet file and key range, made up of as many 4 KB Spark bitmaps as its
key count requires. Each key sets bits in a single bitmap (a blocked Bloom filter). A key that
matches no filter is definitely absent. The remaining keys are checked against the matching files
to eliminate false positives, so results are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    ceil,
    col,
    conv,
    count,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from kerbflow.errors import ConfigurationError
from kerbflow.operators.frames import union_allow_missing_columns
from kerbflow.operators.joins import expand, lookup
from kerbflow.operators.pruning import prune_by_key_ranges
from kerbflow.sources.pins import list_input_files, path_of
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.warehouse import Table

# With 7 hashes, 10 bits per key gives a false positive rate of about 1 in 120 per filter.
DEFAULT_BITS_PER_KEY = 10

_NUM_HASHES = 7
_BITMAP_BITS = 1 << 15
_RANGE_BITS = 20
_MAX_PARTS = 16
_FILTER_KEY_COLUMNS = ["file", "key_range"]


class KeyBloomFilters:
    """Bloom filters, persisted in ``store``, for a table read directly from Parquet files.

    Initialization scans and indexes only new or modified files. Filters for deleted files are
    ignored, so the index stays current regardless of which process writes to the table.
    """

    def __init__(
        self,
        store: Table,
        rows: DataFrame,
        key: str,
        bits_per_key: int = DEFAULT_BITS_PER_KEY,
    ):
        if bits_per_key < 1:
            raise ConfigurationError("a filter needs at least one bit per key")
        self._store = store
        self._key = key
        self._keys = rows.select(key)
        input_files = list_input_files(rows).select(
            _file_version(), "_metadata.file_path"
        )
        self._files = new_files = snapshot(input_files)
        if store.exists():
            new_files = new_files.join(
                store.read().select("file").distinct(), "file", "left_anti"
            )
        if not (store.exists() and new_files.isEmpty()):
            new_filters = self._built(self._keys_in(new_files), bits_per_key)
            # Add a marker row per file so that files with no keys are not rescanned.
            store.append(
                union_allow_missing_columns(new_filters, new_files.select("file"))
            )
        if store.part_count() > _MAX_PARTS:
            store.combine_newest(
                lambda filters: lookup(filters, self._files, "file", "left_semi")
            )

    @property
    def file_count(self) -> int:
        """The number of files in the table."""
        return self._files.count()

    def possible_hits(self, batch: DataFrame) -> DataFrame:
        """Return candidate (key, ``file``) pairs for a batch, using only the Bloom filters."""
        key = col(self._key)
        batch_keys = self._ranged(batch.select(self._key)).distinct()
        filters = prune_by_key_ranges(self._store.read(), batch_keys, "key_range")
        stats = filters.select(
            *_FILTER_KEY_COLUMNS, "blocks", "lowest", "highest"
        ).distinct()
        stats = lookup(stats, self._files, "file", "left_semi")
        in_range = expand(batch_keys, stats, "key_range").filter(
            f"{self._key} BETWEEN lowest AND highest"
        )
        probes = snapshot(in_range.select(*_FILTER_KEY_COLUMNS, self._block(), key))
        bitmaps = expand(
            filters.select(*_FILTER_KEY_COLUMNS, "block", "bitmap"),
            probes,
            [*_FILTER_KEY_COLUMNS, "block"],
        )
        return snapshot(
            bitmaps.filter(forall(self._bits(), _is_bit_set)).select(key, "file")
        )

    def confirmed(self, possible_hits: DataFrame) -> DataFrame:
        """Return the candidate keys that exist in the table, reading only the candidate files."""
        files = self._files.join(
            possible_hits.select("file").distinct(), "file", "left_semi"
        )
        candidate_keys = possible_hits.select(self._key).distinct()
        stored_keys = prune_by_key_ranges(
            self._keys_in(files), candidate_keys, self._key
        )
        return lookup(stored_keys, candidate_keys, self._key, "left_semi").distinct()

    def existing(self, batch: DataFrame) -> DataFrame:
        """Return the distinct keys in a batch that already exist in the table."""
        return snapshot(self.confirmed(self.possible_hits(batch)))

    def _keys_in(self, files: DataFrame) -> DataFrame:
        paths = [path_of(uri) for (uri,) in files.select("file_path").collect()]
        return self._store.spark.read.schema(self._keys.schema).parquet(*paths)

    def _built(self, keys: DataFrame, bits_per_key: int) -> DataFrame:
        bucketed_keys = self._ranged(keys.select(_file_version(), self._key))
        stats = bucketed_keys.groupBy(_FILTER_KEY_COLUMNS).agg(
            ceil(count("*") * bits_per_key / _BITMAP_BITS).alias("blocks"),
            F.min(self._key).alias("lowest"),
            F.max(self._key).alias("highest"),
        )
        return (
            lookup(bucketed_keys, snapshot(stats), _FILTER_KEY_COLUMNS)
            .select(*stats.columns, self._block(), explode(self._bits()).alias("bit"))
            .groupBy(*stats.columns, "block")
            .agg(bitmap_construct_agg("bit").alias("bitmap"))
            .sortWithinPartitions("key_range")
        )

    def _ranged(self, keys: DataFrame) -> DataFrame:
        # Cast to bigint because equal values of different types hash differently.
        key = col(self._key).cast("bigint")
        columns = {self._key: key, "key_range": shiftright(key, _RANGE_BITS)}
        return keys.filter(key.isNotNull()).withColumns(columns)

    def _block(self) -> Column:
        return pmod(xxhash64(self._key), "blocks").alias("block")

    def _bits(self) -> Column:
        hashes = (xxhash64(self._key, lit(salt)) for salt in range(_NUM_HASHES))
        return array(*(pmod(value, _BITMAP_BITS) for value in hashes))


def _file_version() -> Column:
    fields = ("file_path", "file_size", "file_modification_time")
    return xxhash64(*(f"_metadata.{field}" for field in fields)).alias("file")


def _is_bit_set(bit: Column) -> Column:
    byte = substring("bitmap", shiftright(bit, 3).cast("int") + 1, lit(1))
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
