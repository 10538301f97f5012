"""Write pages as indexed ZIP packages of WARC records, with payload deduplication."""

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from kerbflow.errors import ConfigurationError
from kerbflow.llm.columns import encode_utf8
from kerbflow.llm.files import locate
from kerbflow.llm.warc.records import PAGE_ID_FIELD, serialise_record
from kerbflow.operators.joins import lookup
from kerbflow.sources import filesystem
from kerbflow.sources.scratch import snapshot

# WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH = re.compile(r"\w+://([^/?#]*)([^#]*)")


def write_packages(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    records_per_member: int = 50_000,
    compression_level: int = 1,
) -> DataFrame:
    """Write one WARC record per page to ``folder`` and return ``(package, records)``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the rest become revisit records. Null ids sort lowest, ties go
    to the larger URL, and duplicate rows produce duplicate records. Null HTML becomes an empty
    payload, a missing URL becomes ``about:blank``, and whitespace in URLs is percent-encoded. Pages
    are never split across records.

    The folder must not already contain packages. Each task writes one package to a hidden temporary
    file and renames it on completion, so a retry overwrites the earlier attempt. Empty input
    produces no packages.
    """
    if filesystem.glob_paths(pages.sparkSession, folder, "*.wacz"):
        raise ConfigurationError(f"{folder} already holds packages")
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    folder = filesystem.qualify_path(pages.sparkSession, folder)
    file_system, folder_path = locate(folder)
    file_system.create_dir(folder_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        records = (_record(row, timestamp, compression_level) for row in rows)
        if first := list(islice(records, 1)):
            package = f"{folder}/part-{TaskContext.get().partitionId():06d}.wacz"
            count = _write_package(package, chain(first, records), records_per_member)
            yield pa.record_batch({"package": [package], "records": [count]})

    capture = struct(
        col(id_column).cast("bigint").alias("id"), col(url_column).alias("url")
    )
    captures = pages.select(
        capture.alias("capture"), encode_utf8(html_column).alias("payload")
    )
    deduplicated_df = _deduplicate_payloads(captures, min_revisit_bytes)
    return snapshot(
        deduplicated_df.mapInArrow(write_partition, "package string, records bigint")
    )


def _deduplicate_payloads(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace each duplicate payload with a reference to its ``original`` capture."""
    hashed_df = captures.selectExpr(
        "*", "unhex(sha1(payload)) AS sha1", "length(payload) AS size"
    )
    candidates = snapshot(
        hashed_df.filter(col("size") >= min_revisit_bytes).select("sha1", "capture")
    )
    digest_groups = candidates.groupBy("sha1").agg(
        F.max("capture").alias("latest"), F.count("*").alias("n")
    )
    originals = snapshot(digest_groups.filter(col("n") > 1).drop("n"))
    is_revisit = coalesce(col("latest") != col("capture"), lit(False))
    return lookup(hashed_df, originals, "sha1", "left", like=candidates).select(
        "capture",
        "sha1",
        "size",
        when(is_revisit, col("latest")).alias("original"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _record(
    row: dict, timestamp: datetime, compression_level: int
) -> tuple[bytes, str, dict]:
    """Build a page's gzipped WARC record, along with its CDXJ index key and fields."""
    capture = row["capture"]
    original = row["original"]
    uri = _uri(capture)
    digest = "sha1:" + base64.b32encode(row["sha1"]).decode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        PAGE_ID_FIELD: capture["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _uri(original)
        fields["WARC-Refers-To-Date"] = fields["WARC-Date"]
    record = serialise_record(
        fields, _HTTP_HEADER_TEMPLATE.format(row["size"]).encode() + row["payload"]
    )
    mime = "warc/revisit" if original else "text/html"
    return (
        gzip.compress(record, compression_level, mtime=0),
        f"{_sort_key(uri)} {timestamp:%Y%m%d%H%M%S}",
        {"url": uri, "mime": mime, "status": 200, "digest": digest},
    )


def _uri(capture: dict) -> str:
    return _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), capture["url"] or "about:blank"
    )


def _record_id(capture: dict, digest: str) -> str:
    name = json.dumps([capture["id"], capture["url"], digest])
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _sort_key(uri: str) -> str:
    """Return the SURT-style index sort key: the lowercased URI with its host labels reversed."""
    if not (match := _HOST_AND_PATH.match(uri.lower())):
        return uri.lower()
    return f"{','.join(reversed(match[1].split('.')))}){match[2] or '/'}"


def _write_package(
    package: str, records: Iterator[tuple], records_per_member: int
) -> int:
    file_system, path = locate(package)
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}.unfinished"
    resources, count = [], 0
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        with zipfile.ZipFile(file, "w") as archive:
            for member_number, first in enumerate(records):
                name, index = f"data-{member_number}.warc.gz", []
                member_records = chain([first], islice(records, records_per_member - 1))
                resources.append(
                    _store(
                        archive,
                        f"archive/{name}",
                        _index_records(member_records, name, index),
                    )
                )
                resources.append(
                    _store(
                        archive, f"indexes/index-{member_number}.cdxj", sorted(index)
                    )
                )
                count += len(index)
            manifest = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _store(archive, "datapackage.json", [json.dumps(manifest).encode()])
    file_system.move(temp_path, path)
    return count


def _index_records(
    records: Iterable[tuple], filename: str, index: list[bytes]
) -> Iterator[bytes]:
    """Yield each record's bytes and append its CDXJ line to ``index``."""
    offset = 0
    for data, key, fields in records:
        location = {"filename": filename, "offset": offset, "length": len(data)}
        index.append(f"{key} {json.dumps(fields | location)}\n".encode())
        offset += len(data)
        yield data


def _store(archive: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP member and return its entry for the package manifest."""
    digest, size = hashlib.sha256(), 0
    with archive.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }
