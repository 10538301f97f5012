"""Read WARC records from ZIP packages without extracting them.

Reading has three steps, each returning a DataFrame: list the members in the central directories,
locate the records using the packages' indexes, and read the records at those locations. Filter the
locations, for example by ``url``, to read only the matching byte ranges.
"""

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.llm.files import locate
from kerbflow.llm.warc.errors import ArchiveError
from kerbflow.llm.warc.records import PAGE_ID_FIELD, parse_records, format_sha1_digest
from kerbflow.llm.warc.zip_directory import (
    STORED,
    iter_member_lines,
    iter_members,
    read_range,
)
from kerbflow.operators.joins import lookup
from kerbflow.operators.ordering import with_running_totals, with_previous
from kerbflow.operators.skew import get_shuffle_partitions
from kerbflow.sources import filesystem
from kerbflow.sources.scratch import snapshot

Rows = Iterator[dict]

_ARCHIVE_NAME_PATTERN = r"\.warc(\.gz)?$"
_INDEX_NAME_PATTERN = r"^indexes/.*\.cdxj?(\.gz)?$"
_INDEX_FIELDS = "url string, filename string, offset string, length string"
_BATCH_BYTES, _ROW_OVERHEAD = 8 << 20, 1024


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the packages in a folder. See :func:`read_records` for the schema."""
    return read_records(locate_records(list_members(spark, folder)))


def list_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the members of a folder's packages as ``(package, name, method, crc, start, size)``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.{wacz,zip}")
    packages = reader.load(filesystem.literal(folder)).select(
        col("path").alias("package")
    )
    columns = "name string, method int, crc bigint, start bigint, size bigint"
    return snapshot(
        _map_packages(packages, lambda file, _: iter_members(file), columns)
    )


def locate_records(listed: DataFrame) -> DataFrame:
    """Return ``(package, url, start, size)`` for each record indexed in the ``listed`` members.

    Unindexed byte ranges are returned with a null URL, so their records are still read. The job
    fails if an index has a checksum mismatch or a malformed line, if its entries overlap or fall
    outside their archive, or if an archive is compressed at the ZIP level.
    """

    def package_error(subject: Column | str, message: str) -> Column:
        return raise_error(concat("package", lit(": "), subject, lit(f" {message}")))

    num_partitions = get_shuffle_partitions(listed.sparkSession)
    indexes = listed.where(col("name").rlike(_INDEX_NAME_PATTERN)).repartition(
        num_partitions, "package", "name"
    )
    line = col("line").cast("string")
    entry = from_json(
        regexp_extract(line, r"(?s)^[^ ]+ [^ ]+ (\{.*)", 1), _INDEX_FIELDS
    )
    offset, size = (
        col(f"entry.{name}").try_cast("bigint") for name in ("offset", "length")
    )
    is_valid = col("entry.filename").isNotNull() & (offset >= 0) & (size > 0)
    size = when(is_valid, size).otherwise(package_error(line, "is not an index entry"))
    entries = snapshot(
        _map_packages(indexes, _read_index_lines, "line binary")
        .withColumn("entry", entry)
        .select(
            "package",
            "entry.url",
            "entry.filename",
            offset.alias("skip"),
            size.alias("size"),
        )
    )
    is_stored = col("method") == STORED
    compression_error = package_error("name", "is not stored as it is")
    archives = listed.where(col("name").rlike(_ARCHIVE_NAME_PATTERN)).select(
        "package",
        regexp_replace("name", "^archive/", "").alias("filename"),
        when(is_stored, col("start")).otherwise(compression_error).alias("start"),
        col("size").alias("room"),
    )
    start = when(expr("size <= room - skip"), expr("start + skip"))
    start = start.otherwise(
        package_error("filename", "lacks a record that its index lists")
    )
    indexed = lookup(entries, archives, ["package", "filename"], "left")
    indexed = snapshot(indexed.select("package", "url", start.alias("start"), "size"))
    return indexed.unionByName(
        _find_unindexed_ranges(archives, indexed), allowMissingColumns=True
    )


def _read_index_lines(file: pa.NativeFile, indexes: Rows) -> Rows:
    """Yield index entry lines, skipping blanks, metadata and legacy (non-JSON) CDX indexes."""
    for index in indexes:
        for line_number, line in enumerate(iter_member_lines(file, index)):
            if line_number == 0 and line.startswith(b" CDX "):
                break
            if line.strip() and not line.startswith((b"!meta ", b"@")):
                yield {"line": line}


def _find_unindexed_ranges(archives: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return the archive byte ranges that no index entry covers.

    Uses a sweep line in which the boundaries of adjacent records cancel out. Complete indexes leave
    no boundaries. Any that remain are sorted, and a running total gives each range's coverage.
    """
    archive_deltas = archives.selectExpr(
        "package", "stack(2, start, 1, start + room, -1) AS (at, owed)"
    )
    deltas = archive_deltas.union(
        indexed.selectExpr("package", "stack(2, start, -1, start + size, 1)")
    )
    deltas = snapshot(
        deltas.groupBy("package", "at").agg(F.sum("owed").alias("n")).where("n <> 0")
    )
    if deltas.isEmpty():
        return indexed.limit(0)
    running_totals = with_running_totals(
        deltas, ["package", "at"], {"owed": col("n"), "place": lit(1)}
    )
    ranges = with_previous(running_totals, "place", "at", "start")
    overlap_error = raise_error(concat("package", lit(": index entries overlap")))
    is_gap = when(expr("owed - n < 0"), overlap_error).otherwise(expr("owed - n > 0"))
    return snapshot(
        ranges.where(is_gap).selectExpr("package", "start", "at - start AS size")
    )


def read_records(places: DataFrame) -> DataFrame:
    """Read the records at the given locations, partitioning packages of any size by byte range.

    The columns are ``package``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``page_id``, ``payload_digest`` (as declared), ``payload`` (without HTTP headers), ``intact``
    (whether the digest matches, or null if it cannot be verified) and ``fields`` (all WARC headers).
    A corrupt ZIP directory or record fails the job with an error that names the package.
    """
    sorted_locations = (
        places.select("package", "start", "size")
        .repartitionByRange(
            get_shuffle_partitions(places.sparkSession), "package", "start"
        )
        .sortWithinPartitions("package", "start")
    )
    fields = col("fields")
    columns = "fields map<string, string>, payload binary, intact boolean"
    return _map_packages(sorted_locations, _read_records_at, columns).select(
        "package",
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
        fields[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
        fields["warc-payload-digest"].alias("payload_digest"),
        "payload",
        "intact",
        "fields",
    )


def _read_records_at(file: pa.NativeFile, places: Rows) -> Rows:
    """Yield the records at locations sorted by offset, coalescing adjacent ranges into one read."""
    start = stop = 0
    for location in places:
        if location["start"] != stop or stop - start + location["size"] > _BATCH_BYTES:
            yield from _read_records_in_range(file, start, stop - start)
            start = location["start"]
        stop = location["start"] + location["size"]
    yield from _read_records_in_range(file, start, stop - start)


def _read_records_in_range(file: pa.NativeFile, start: int, size: int) -> Rows:
    fits_in_batch = size <= _BATCH_BYTES
    raw = (
        io.BytesIO(read_range(file, start, size))
        if fits_in_batch
        else file.get_stream(start, size)
    )
    stream = io.BufferedReader(raw)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for fields, payload in parse_records(stream):
        digest = fields.get("warc-payload-digest", "")
        is_verifiable = (
            digest.startswith("sha1:") and fields.get("warc-type") != "revisit"
        )
        intact = digest == format_sha1_digest(payload) if is_verifiable else None
        yield {"fields": fields, "payload": payload, "intact": intact}


def _map_packages(
    rows: DataFrame, read: Callable[[pa.NativeFile, Rows], Rows], columns: str
) -> DataFrame:
    """Apply ``read(file, rows)`` to each group of consecutive rows with the same ``package``."""
    schema = StructType.fromDDL(f"package string, {columns}")
    arrow_schema = to_arrow_schema(schema)

    def iter_output_rows(batches: Iterator[pa.RecordBatch]) -> Rows:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        for package, package_rows in groupby(input_rows, itemgetter("package")):
            file_system, path = locate(package)
            try:
                with file_system.open_input_file(path) as file:
                    yield from (
                        {"package": package, **row} for row in read(file, package_rows)
                    )
            except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ArchiveError(f"{package}: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in iter_output_rows(batches):
            buffer.append(row)
            size += _ROW_OVERHEAD + len(row.get("payload", b""))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(read_partition, schema)
