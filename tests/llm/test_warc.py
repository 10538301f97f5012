"""The URLs, pages and corrupt archives in these tests are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from kerbflow.errors import ConfigurationError
from kerbflow.llm import queries
from kerbflow.llm.files import locate
from kerbflow.llm.warc import reader, zip_directory
from kerbflow.llm.warc.errors import ArchiveError
from kerbflow.llm.warc.records import parse_records, serialise_record
from kerbflow.llm.warc.writer import write_packages
from kerbflow.sources.values import values_frame
from tests.llm.support import (
    assert_equals_sql,
    generate_prose,
    sample_rows,
    with_conflicting_columns,
    write_folder,
)
from tests.support import collect_sorted_rows

EDGE_CASE_PAGES = [
    (-1, None, None),
    (-2, "", ""),
    (-3, "http://a.example/x y\r\nWARC-Type: revisit", "a\r\n\r\nWARC/1.1\r\n\r\n"),
    (-4, "http://b.example/é{\u2028", generate_prose(1, 40_000)),
    *((-n, f"http://copy.example/{n}", "<p>one hot page</p>") for n in range(10, 50)),
]


def pages(spark, rows):
    schema = "page_id bigint, url string, html string"
    return with_conflicting_columns(values_frame(spark, rows, schema))


def zipped(contents, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, (content, compression) in contents.items():
            archive.writestr(name, content, compression)
    return buffer.getvalue()


def test_archived_pages_match_reference_sql(spark, as_if_large, tmp_path):
    rows = (
        sample_rows("pages", "page_id", "url", "html")
        + EDGE_CASE_PAGES
        + EDGE_CASE_PAGES[:5]
    )
    folder = write_folder(tmp_path, pages=pages(spark, rows))
    result_df = queries.archived_pages(spark, folder)
    assert_equals_sql(result_df, queries.ARCHIVED_PAGES_SQL, folder, "pages")


def test_packages_are_valid_zip_files_with_random_access_to_records(spark, tmp_path):
    folder = str(tmp_path / "100% [new]")
    rows = [*EDGE_CASE_PAGES[2:5], (None, "http://c.example/", "c")]
    packages_df = write_packages(
        pages(spark, rows).coalesce(1), folder, records_per_member=3
    )
    with zipfile.ZipFile(locate(packages_df.first().package)[1]) as archive:
        assert archive.testzip() is None
        manifest = json.loads(archive.read("datapackage.json"))
        resource_paths = [resource["path"] for resource in manifest["resources"]]
        assert resource_paths == archive.namelist()[:-1] and len(resource_paths) == 4
    locations_df = reader.locate_records(reader.list_members(spark, folder))
    actual = collect_sorted_rows(
        reader.read_records(locations_df), "page_id", "payload", "intact"
    )
    assert Counter(actual) == Counter(
        (page_id, html.encode(), True) for page_id, _, html in rows
    )
    single_record_df = reader.read_records(
        locations_df.filter("url = 'http://c.example/'")
    )
    assert collect_sorted_rows(single_record_df, "payload") == [(b"c",)]
    with pytest.raises(ConfigurationError, match="already holds"):
        write_packages(pages(spark, rows), folder)


def test_reads_third_party_packages_with_compressed_or_missing_indexes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reader, "_BATCH_BYTES", 100)
    first, second = (
        serialise_record({"WARC-Type": "resource"}, body) for body in (b"one", b"two")
    )
    index_entry = {
        "url": "u",
        "filename": "a.warc",
        "offset": str(len(first)),
        "length": len(second),
    }
    index = gzip.compress(b"!meta 0 {}\n") + gzip.compress(
        b"key 2020 " + json.dumps(index_entry).encode()
    )
    contents = {
        "archive/a.warc": (first + second, zipfile.ZIP_STORED),
        "archive/b.warc.gz": (
            gzip.compress(first) + gzip.compress(first),
            zipfile.ZIP_STORED,
        ),
        "indexes/index.cdx.gz": (index, zipfile.ZIP_DEFLATED),
    }
    (tmp_path / "foreign.wacz").write_bytes(zipped(contents))
    actual = collect_sorted_rows(
        reader.read_packages(spark, str(tmp_path)), "payload", "intact"
    )
    assert actual == [(b"one", None)] * 3 + [(b"two", None)]


RECORD = serialise_record({"WARC-Type": "resource"}, b"body")


def entry(offset=0, length=len(RECORD), filename="a.warc"):
    location = {"url": "u", "filename": filename, "offset": offset, "length": length}
    return f"key 2020 {json.dumps(location)}\n".encode()


@pytest.mark.parametrize(
    "index, fault",
    [
        (b"flipped" + entry(), "does not have its stated CRC-32"),
        (entry()[:-9], "is not an index entry"),
        (entry(filename="b.warc"), "b.warc lacks a record"),
        (entry(offset=2 * len(RECORD)), "a.warc lacks a record"),
        (entry() + entry(length=2 * len(RECORD)), "index entries overlap"),
    ],
    ids=["checksum", "line", "file", "range", "overlap"],
)
def test_corrupt_index_fails_the_job(spark, tmp_path, index, fault):
    contents = {"archive/a.warc": RECORD * 2, "indexes/index.cdxj": index}
    package = zipped(
        {name: (data, zipfile.ZIP_STORED) for name, data in contents.items()}
    )
    (tmp_path / "damaged.wacz").write_bytes(package.replace(b"flipped", b"flippeD"))
    with pytest.raises(Exception, match=f"damaged.wacz: .*{fault}"):
        reader.read_packages(spark, str(tmp_path)).collect()


def test_duplicate_payloads_meeting_min_size_become_revisit_records(spark, tmp_path):
    rows = [
        (page_id, f"http://d.example/{page_id}", "é" * (page_id % 5))
        for page_id in range(-8, 12)
    ]
    write_packages(pages(spark, rows), str(tmp_path), min_revisit_bytes=4)
    records = {
        row.page_id: row for row in reader.read_packages(spark, str(tmp_path)).collect()
    }
    assert len(records) == len(rows)
    for page_id, _, html in rows:
        canonical_id = max(
            other_id for other_id, _, other_html in rows if other_html == html
        )
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        expected = ("response", None, html.encode())
        if canonical_id != page_id and len(html.encode()) >= 4:
            expected = ("revisit", records[canonical_id].record_id, b"")
        assert (
            records[page_id].record_type,
            records[page_id].refers_to,
            records[page_id].payload,
        ) == expected
        assert records[page_id].payload_digest == f"sha1:{digest}"


@pytest.mark.parametrize("zip64_above", [0, 40, 2**31])
def test_directory_is_parsed_with_and_without_zip64_fields(monkeypatch, zip64_above):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_above)
    contents = {"long": b"x" * 90, "näme": b"second", "empty": b""}
    data = zipped(
        {n: (c, zipfile.ZIP_STORED) for n, c in contents.items()}, b"PK\x05\x06" * 9
    )
    members = zip_directory.iter_members(pa.BufferReader(data))
    assert (b"PK\x06\x06" in data) == (zip64_above < 2**31)
    assert {m["name"]: data[m["start"] :][: m["size"]] for m in members} == contents


def test_locates_members_at_offsets_beyond_four_gigabytes(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(2**32 + 5)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = zip_directory.iter_members(file)
        assert (
            zip_directory.read_range(file, member["start"], member["size"]) == b"away"
        )


def test_truncated_archives_and_records_raise_archive_error():
    valid_zip = zipped({"a": (b"content", zipfile.ZIP_STORED)})
    for truncated_zip in (b"", valid_zip[:-5], valid_zip[3:]):
        with pytest.raises(ArchiveError):
            list(zip_directory.iter_members(pa.BufferReader(truncated_zip)))
    with pytest.raises(ArchiveError, match="cut short"):
        list(parse_records(io.BytesIO(serialise_record({}, b"a long block")[:-8])))


def test_empty_input_returns_no_records(spark, tmp_path):
    assert queries.archived_pages(
        spark, write_folder(tmp_path, pages=pages(spark, []))
    ).isEmpty()
