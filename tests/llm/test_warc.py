"""Tests for WARC format validity, payload deduplication and index-based range reads."""

import base64
import gzip
import hashlib
import io
import re

import pytest
from pyspark.errors import PythonException

from flatledger.llm import queries, warc
from flatledger.llm.warc_records import DamagedRecordError, iter_gzip_members
from tests.llm.corpora import make_documents_df, make_text
from tests.support import assert_same_rows, read_table, rows, collect_tuples

SCHEMA = "page_id long, url string, html string"
# Synthetic pages; one URL and one body mimic WARC record headers.
PAGES = [
    (5, "https://example.com/a", "<p>same</p>"),
    (2, "https://example.com/b", "<p>same</p>"),
    (2, "https://example.com/b", "<p>same</p>"),
    (None, "https://example.com/c", "<p>same</p>"),
    (7, None, None),
    (8, "", ""),
    (
        9,
        "https://example.com/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n한😀\0",
    ),
    (10, "https://example.com/long", make_text("long", 400_000)),
    *(
        (page_id, f"https://example.com/{page_id}", make_text(page_id, 300))
        for page_id in range(11, 60)
    ),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    warc.write_archives(
        make_documents_df(spark, PAGES, SCHEMA), str(folder), file_bytes=4000
    )
    return folder


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, collection):
    path = str(collection)
    original_ids = {5: 2, None: 2, 8: 7}
    expected = [
        {
            "page_id": page_id,
            "record_type": "revisit" if page_id in original_ids else "response",
            "refers_to": original_ids.get(page_id),
            "payload_bytes": len((html or "").encode()),
            "payload_digest": digest(html),
            "payload": None if page_id in original_ids else (html or "").encode(),
        }
        for page_id, _, html in PAGES
    ]
    assert_same_rows(
        warc.read_records(warc.read_index(spark, path), path).drop("url"), expected
    )


@pytest.mark.parametrize("wanted", ["true", "page_id IN (5, 8, 30)", "false"])
def test_selected_pages_round_trip(spark, collection, wanted):
    selected_df = warc.read_index(spark, str(collection)).where(wanted)
    expected_df = (
        make_documents_df(spark, PAGES, SCHEMA).where(wanted).fillna("", ["html"])
    )
    assert_same_rows(warc.read_pages(selected_df, str(collection)), expected_df)


def test_archives_can_be_read_sequentially_without_index(collection):
    record_types = []
    record_ids = set()
    archives = list(collection.glob("data/*.warc.gz"))
    for archive in archives:
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            length = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
            record_types.append(fields["WARC-Type"])
            record_ids.add(fields["WARC-Record-ID"])
            remaining = remaining[length + 4 :]
    assert record_types.count("warcinfo") == len(archives) > 8
    assert len(record_ids) == len(record_types) == len(archives) + len(PAGES)


def test_scanning_archives_rebuilds_index(spark, collection, tmp_path):
    (tmp_path / "data").symlink_to(collection / "data")
    warc.index_archives(spark, str(tmp_path))
    rebuilt_df, original_df = (
        warc.read_index(spark, str(path)) for path in (tmp_path, collection)
    )
    assert_same_rows(rebuilt_df.drop("url"), original_df.drop("url"))


def make_warc_record(record_type, url, block, extra_headers=""):
    """Build a synthetic gzipped WARC record as a third-party tool might write it."""
    header = f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Target-URI: <{url}>\r\n{extra_headers}"
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(f"{header}{block}\r\n\r\n".encode())


def test_indexes_and_reads_third_party_archive(spark, tmp_path):
    http_headers = "HTTP/1.1 200 OK\r\nServer: made-up\r\n\r\n"
    records = [
        make_warc_record("request", "a:1", "GET / HTTP/1.1\r\n\r\n"),
        make_warc_record("response", "a:1", f"{http_headers}<p>"),
        make_warc_record(
            "revisit",
            "a:2",
            http_headers,
            f"WARC-Payload-Digest: sha1:{digest('<p>')}\r\n",
        ),
    ]
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "a crawl.warc.gz").write_bytes(b"".join(records))
    warc.index_archives(spark, str(tmp_path))
    pages_df = warc.read_pages(warc.read_index(spark, str(tmp_path)), str(tmp_path))
    assert sorted(collect_tuples(pages_df, "url", "html")) == [
        ("a:1", "<p>"),
        ("a:2", "<p>"),
    ]
    with pytest.raises(DamagedRecordError, match="cut off"):
        list(iter_gzip_members(io.BytesIO(b"".join(records)[:-5])))


def test_coalesces_nearby_ranges_within_limits():
    ranges = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 25, 5),
        ("a", 36, 4),
        ("a", 40, 99),
        ("b", 139, 1),
    ]
    entries = [
        dict(zip(("file", "offset", "length"), byte_range)) for byte_range in ranges
    ]
    reads = warc.coalesce_ranges(entries, max_gap=5, max_read=50)
    assert [[entry["offset"] for entry in read] for read in reads] == [
        [0, 10, 25],
        [36],
        [40],
        [139],
    ]


def test_corrupt_record_fails_only_reads_that_select_it(spark, tmp_path):
    path = str(tmp_path)
    warc.write_archives(make_documents_df(spark, PAGES[-3:], SCHEMA).coalesce(1), path)
    index_df = warc.read_index(spark, path)
    (middle_entry,) = rows(index_df.where("page_id = 58"))
    # Simulate corruption in the middle record.
    with (tmp_path / "data" / middle_entry["file"]).open("r+b") as archive:
        archive.seek(middle_entry["offset"] + 100)
        archive.write(b"rot")
    assert warc.read_records(index_df.where("page_id != 58"), path).count() == 2
    with pytest.raises(PythonException, match="DamagedRecordError"):
        warc.read_records(index_df, path).count()


@pytest.mark.parametrize(("pages", "revisits"), [(PAGES[:6], 2), ([], 0)])
def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, tmp_path, pages, revisits
):
    warc.write_archives(
        make_documents_df(spark, pages, SCHEMA), str(tmp_path), min_revisit_bytes=1
    )
    index_df = warc.read_index(spark, str(tmp_path))
    record_types = collect_tuples(
        warc.read_records(index_df, str(tmp_path)), "record_type"
    )
    assert (
        len(record_types) == len(pages) and record_types.count(("revisit",)) == revisits
    )


def test_round_trip_query_reports_size_and_digest_per_page(spark, small_dir):
    pages = collect_tuples(read_table(small_dir, "pages"), "page_id", "html")
    result_df = queries.warc_round_trip(spark, small_dir)
    assert sorted(
        collect_tuples(result_df, "page_id", "payload_bytes", "payload_digest")
    ) == sorted((page_id, len(html.encode()), digest(html)) for page_id, html in pages)
