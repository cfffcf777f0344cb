"""Tests for writing indexed WARC archives of synthetic pages and reading all or selected records."""

import gzip
import hashlib
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tarmac.llm import warc
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, table

SMALL_SETTINGS = warc.Settings(archive_bytes=4000, max_gap=500, read_bytes=2000)
COPIED, TOO_SHORT = "é" * 50, "x" * 99
PAGES = [
    *((n, f"http://example.org/{n}", random_text(Random(n), 30)) for n in range(40)),
    *((100 + n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *((n, f"http://example.org/{n}", COPIED) for n in (203, 201, 201, None, 202)),
    *((n, "", TOO_SHORT) for n in (300, 301)),
    (400, "http://example.org/ä b\r\nWARC-Type: revisit", "a\r\n\r\nWARC/1.1\r\n\r\n"),
]


def create_pages_df(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "with space"
    conflicting_columns_df = create_pages_df(spark, PAGES).withColumns(
        {"offset": F.lit(0), "payload_digest": F.lit(0)}
    )
    warc.write_archives(conflicting_columns_df, str(path), settings=SMALL_SETTINGS)
    return path


def test_all_pages_round_trip(spark, folder):
    restored_df = warc.read_pages(
        warc.read_index(spark, str(folder)), str(folder), SMALL_SETTINGS
    )
    assert_rows_equal(
        restored_df, [(page_id, url, html or "") for page_id, url, html in PAGES]
    )


def test_revisit_resolves_payload_from_filtered_out_response(spark, folder):
    filtered_index_df = warc.read_index(spark, str(folder)).filter(
        "page_id IN (3, 5, 203)"
    )
    expected = [page for page in PAGES if page[0] in (3, 5, 203)]
    assert_rows_equal(
        warc.read_pages(filtered_index_df, str(folder), SMALL_SETTINGS), expected
    )


def test_large_duplicate_payloads_become_revisits_of_first_record(spark, folder):
    def build_manifest_row(page_id, _, html):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 201)
            if html == COPIED and page_id != 201
            else ("response", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
        )

    records_df = warc.read_records(
        warc.read_index(spark, str(folder)), str(folder), SMALL_SETTINGS
    )
    assert_rows_equal(
        warc.payload_manifest(records_df), [build_manifest_row(*page) for page in PAGES]
    )


def test_index_covers_archives_with_one_gzip_member_per_record(spark, folder):
    index_rows = warc.read_index(spark, str(folder)).collect()
    archives = {path.name: path.read_bytes() for path in folder.glob("archives/*")}
    assert len(archives) > 4
    assert sum(row.length for row in index_rows) == sum(map(len, archives.values()))
    for row in index_rows:
        record = gzip.decompress(
            archives[row.archive][row.offset : row.offset + row.length]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(f"WARC/1.1\r\nWARC-Type: {row.record_type}".encode())
        assert header.count(b"\nWARC-Type") == 1
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_coalesces_nearby_byte_ranges():
    groups = warc.coalesce_ranges(
        [0, 10, 25, 100, 100], [10, 20, 30, 110, 110], max_gap=5
    )
    assert list(groups) == [range(0, 3), range(3, 5)]


def test_read_raises_when_record_does_not_match_index(spark, folder):
    index_df = warc.read_index(spark, str(folder)).withColumn(
        "payload_digest", F.lit("0")
    )
    with pytest.raises(PythonException, match="does not match its index entry"):
        warc.read_records(index_df, str(folder)).collect()


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "empty")
    assert_rows_equal(
        warc.read_records(warc.write_archives(create_pages_df(spark, []), path), path),
        [],
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(create_pages_df(spark, []), path)
