"""Store web pages in indexed WARC archives and read selected records by byte range.

Collection directory layout::

    data/NAME.warc.gz   records, each stored as an independently readable gzip member
    index/              Parquet: each record's file, offset, length, url, payload_digest and more

Readers select records by filtering or joining the index, without opening any archives. The selected
byte ranges are then sorted, and nearby ranges are coalesced into a single read.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flatledger.llm import files, warc_records
from flatledger.llm.documents import nulls_last_id, text_or_empty
from flatledger.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    estimate_partition_count,
    iter_chunks,
    tidy_steps,
    total,
)
from flatledger.llm.warc_records import RESPONSE, REVISIT, DamagedRecordError
from flatledger.sources.scratch import materialize

# Maximum compressed record bytes per task, regardless of how the records are spread across archives.
_TASK_BYTES = 2**27
_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": pa.binary()})


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
    compression_level: int = 3,
) -> None:
    """Write a new collection with one record per ``page_id``, ``url`` and ``html`` row.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a response record
    and the rest as revisit records. Null ids sort last, and rows tied for the lowest id are all
    responses. The index stores each URL unchanged, while the record stores it percent-encoded, or
    ``about:blank`` if it is missing. Other columns are ignored. ``captured_at`` sets the record
    timestamp and defaults to the current time.
    """
    spark = pages.sparkSession
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumns(
        {"order": nulls_last_id("page_id"), "content": unhex(sha2("payload", 256))}
    )
    first_page = F.min(struct("order", "page_id", "url"))
    duplicates = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(first_page.alias("first"), F.max("order").alias("last"))
        .where("first.order < last")
    )
    original = when(col("order") > col("first.order"), col("first"))
    write_fn = partial(
        _write_files,
        folder=files.resolve_data_dir(spark, path),
        date=(captured_at or datetime.now())
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        file_bytes=file_bytes,
        level=compression_level,
    )
    with tidy_steps(spark):
        joined = hashed_pages.join(
            materialize(duplicates, "repeated"), "content", "left"
        )
        records = joined.select("page_id", "url", "payload", original.alias("original"))
        map_batches(records, write_fn, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
            f"{path}/index"
        )


def index_archives(spark: SparkSession, path: str) -> None:
    """Build the index for a collection whose ``data`` was written externally, e.g. by a crawler.

    Each archive is scanned once by a single task. Response and revisit records are indexed, and
    ``page_id`` is null for records that do not have one.
    """
    folder = files.resolve_data_dir(spark, path)
    archives = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz")
    file_names = archives.select(substring_index("path", "/", -1).alias("file"))
    entries = map_batches(
        file_names,
        partial(_scan_files, folder=folder),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    entries.write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a collection's index, which has one row per record."""
    return spark.read.parquet(f"{path}/index")


def read_records(
    index_df: DataFrame, path: str, max_gap: int = 2**16, max_read: int = 2**23
) -> DataFrame:
    """Fetch and validate the record for each index row in ``index_df``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload``, all read from the archive. Revisit records have the size and
    digest of the full payload, but a null ``payload``. Ranges up to ``max_gap`` bytes apart are
    coalesced into reads of at most ``max_read`` bytes; a larger record is read on its own. A corrupt
    record fails the job.
    """
    num_partitions = estimate_partition_count(
        index_df.sparkSession, total(index_df, col("length")), _TASK_BYTES
    )
    ranges = (
        index_df.select("file", "offset", "length", "payload_digest")
        .repartitionByRange(num_partitions, "file", "offset")
        .sortWithinPartitions("file", "offset")
    )
    folder = files.resolve_data_dir(index_df.sparkSession, path)
    read_fn = partial(_read_ranges, folder=folder, max_gap=max_gap, max_read=max_read)
    return map_batches(ranges, read_fn, from_arrow_schema(_RECORD_SCHEMA))


def read_pages(index_df: DataFrame, path: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each row in ``index_df``, resolving revisits.

    Each distinct payload is fetched only once, even if several pages share it.
    """
    responses = read_index(index_df.sparkSession, path).where(
        col("record_type") == RESPONSE
    )
    to_fetch = responses.dropDuplicates(["payload_digest"]).join(
        index_df.select("payload_digest").distinct(), "payload_digest"
    )
    html = read_records(to_fetch, path).select(
        "payload_digest", text_or_empty("payload").alias("html")
    )
    pages = index_df.select("page_id", "url", "payload_digest")
    return pages.join(html, "payload_digest").drop("payload_digest")


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Yield one group of entries per read. Input must be sorted by ``file`` and ``offset``."""
    group = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_read
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())


def _rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 256 + len(row.get("payload") or b"")
        if buffer_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _write_files(
    batches: Batches, folder: str, date: str, file_bytes: int, level: int
) -> Batches:
    def write_archive(name: str, pages: Iterable[dict]) -> Iterator[dict]:
        with files.create(f"{folder}/{name}") as stream:
            offset = stream.write(warc_records.build_warcinfo_record(name, date, level))
            for page in pages:
                digest, original = (
                    warc_records.payload_digest(page["payload"]),
                    page["original"],
                )
                record = warc_records.build_page_record(
                    page, digest, f"{name}#{offset}", date, level
                )
                yield {
                    "page_id": page["page_id"],
                    "url": page["url"],
                    "record_type": REVISIT if original else RESPONSE,
                    "refers_to": original and original["page_id"],
                    "payload_bytes": len(page["payload"]),
                    "payload_digest": digest,
                    "file": name,
                    "offset": offset,
                    "length": len(record),
                }
                offset += stream.write(record)
                if offset >= file_bytes:
                    break

    pages = _iter_rows(batches)
    for file_index, first_page in enumerate(pages):
        entries = write_archive(
            f"{files.unique_file_name(file_index)}.warc.gz", chain([first_page], pages)
        )
        yield from _rows_to_batches(entries, _INDEX_SCHEMA)


def _scan_files(batches: Batches, folder: str) -> Batches:
    def iter_entries() -> Iterator[dict]:
        for archive in _iter_rows(batches):
            with files.open_sequential(f"{folder}/{archive['file']}") as stream:
                for offset, length, content in warc_records.iter_gzip_members(stream):
                    if record := warc_records.parse_record(content):
                        yield record | archive | {"offset": offset, "length": length}

    return _rows_to_batches(iter_entries(), _INDEX_SCHEMA)


def _read_ranges(batches: Batches, folder: str, max_gap: int, max_read: int) -> Batches:
    def iter_records() -> Iterator[dict]:
        for entries in coalesce_ranges(_iter_rows(batches), max_gap, max_read):
            name = entries[0]["file"]
            start = entries[0]["offset"]
            with files.open_random_access(f"{folder}/{name}") as stream:
                data = stream.read_at(_end_offset(entries[-1]) - start, start)
            for entry in entries:
                member = data[entry["offset"] - start : _end_offset(entry) - start]
                record = warc_records.parse_record(
                    warc_records.decompress_member(member)
                )
                if not record or record["payload_digest"] != entry["payload_digest"]:
                    raise DamagedRecordError(
                        f"{name} at {entry['offset']} differs from the index"
                    )
                yield record

    return _rows_to_batches(iter_records(), _RECORD_SCHEMA)
