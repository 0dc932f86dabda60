"""Find out which windows of a corpus occur again, by shuffling fingerprints in place of text.

A *span* is a range of window starts in one document. A *sighting* is a fingerprint that stands for
the windows of a span. Sightings are sifted within each task first, so a passage that is everywhere
leaves a task only once. They then travel as packed records, one row per task and bucket.

Windows need not all be sighted. Each has an *anchor*: of the shorter *seeds* inside it, the first
with the lowest hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Equal windows have equal
anchors and neighbours mostly share theirs, so one sighting can rule out many and none is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from flatledger.llm import arrays
from flatledger.llm.documents import DOCUMENT_KEY, select_keyed_texts
from flatledger.llm.tasks import (
    Batches,
    iter_groups,
    map_batches,
    estimate_partition_count,
    iter_chunks,
    total,
)

SPAN_DTYPE = np.dtype(
    [("doc", "i8"), ("variant", "i8"), ("start", "i4"), ("stop", "i4")]
)
OCCURRENCE_DTYPE = np.dtype(
    [("fingerprint", "u8"), ("route", "u4"), ("span", SPAN_DTYPE)]
)
NO_SPANS = np.empty(0, SPAN_DTYPE)
_NO_SIGHTINGS = np.empty(0, OCCURRENCE_DTYPE)

# How results list the ranges that were cut.
RANGES_TYPE = "array<struct<start: long, stop: long>>"

# A task holds one bucket in memory at a time, and works through up to this many.
RECORDS_PER_BUCKET, BUCKETS_PER_TASK = 2**20, 16
# Anchors are found for this many windows at a time, however long the text.
_WINDOWS_PER_CHUNK = 2**15
_PACKED_SCHEMA = "bucket int, settled boolean, records binary"
_SPANS_SCHEMA = (
    "doc long, variant long, starts array<int>, stops array<int>, windows long"
)

# From a piece of the input to spans that are known to be wanted, and sightings still to be judged.
type Search = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
# From some sightings to the same two, with no more sightings than needed to judge any others.
type Sift = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class AnchoredRuns(NamedTuple):
    """Runs of windows with the same anchor, by their positions among the symbols of a batch."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    seed: np.ndarray


def all_windows(docs: DataFrame) -> DataFrame:
    """Each text with ``starts`` and ``stops`` that span all of it, in a repeatable order."""
    whole = {"starts": array(lit(0)), "stops": array(lit(2**31 - 1))}
    return (
        select_keyed_texts(docs).sortWithinPartitions(DOCUMENT_KEY).withColumns(whole)
    )


def count_windows(spans: DataFrame) -> int:
    """How many windows a result of :func:`find_spans` holds."""
    return total(spans, col("windows"))


def flatten_spans(batch: pa.RecordBatch, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The row, start and stop of a batch's spans, as positions in its texts laid end to end."""
    starts, lists = arrays.flatten_lists(batch["starts"])
    stops, _ = arrays.flatten_lists(batch["stops"])
    row = arrays.parent_indices(np.diff(lists))
    return row, offsets[row] + starts, offsets[row] + stops


def group_windows_by_anchor(
    batch: pa.RecordBatch,
    symbols: np.ndarray,
    offsets: np.ndarray,
    window: int,
    seed_hashes: Callable[[np.ndarray], np.ndarray],
) -> AnchoredRuns:
    """Group the windows in a batch's spans by their anchor."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for low in range(0, len(symbols) - window + 1, _WINDOWS_PER_CHUNK):
        part = symbols[low : low + _WINDOWS_PER_CHUNK + window - 1]
        hashes = seed_hashes(part)
        lowest = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        for step in arrays.doubling_steps(1, len(hashes) - len(part) + window):
            lowest = np.minimum(lowest[:-step], lowest[step:])
        begins, _ = arrays.runs(lowest)
        anchors = lowest[begins].astype(np.uint32).astype(np.int64)
        found.append((low + begins, low + anchors, hashes[anchors]))
    begins, anchors, seeds = map(np.concatenate, zip(*found))
    distinct, _ = arrays.runs(anchors)
    edges = np.append(begins[distinct], len(symbols))

    row, starts, stops = flatten_spans(batch, offsets)
    stops = np.minimum(stops, offsets[row + 1] - window + 1)
    first = np.searchsorted(edges, starts, "right") - 1
    last = np.where(starts < stops, np.searchsorted(edges, stops), first)
    span = arrays.parent_indices(last - first)
    run = arrays.expand_ranges(first, last)
    start = np.maximum(edges[run], starts[span])
    stop = np.minimum(edges[run + 1], stops[span])
    return AnchoredRuns(
        row[span], start, stop, anchors[distinct[run]], seeds[distinct[run]]
    )


def make_spans(
    batch: pa.RecordBatch,
    origins: np.ndarray,
    row: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """Spans of a batch's rows, from positions in which each document begins at its origin."""
    spans = np.empty(len(row), SPAN_DTYPE)
    for name in DOCUMENT_KEY:
        spans[name] = batch[name].to_numpy()[row]
    spans["start"], spans["stop"] = start - origins[row], stop - origins[row]
    return spans


def make_occurrences(
    fingerprints: np.ndarray, seeds: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Sightings whose seed helps to choose their bucket.

    So a fingerprint has to be unique only among those of a bucket, however large the corpus.
    """
    sightings = np.empty(len(spans), OCCURRENCE_DTYPE)
    sightings["fingerprint"], sightings["span"] = fingerprints, spans
    sightings["route"] = arrays.combine(fingerprints, seeds) >> 32
    return sightings


def sift_repeated(sightings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Want every span whose fingerprint is sighted more than once."""
    ordered = sightings.take(np.argsort(sightings["fingerprint"]))
    firsts, copies = arrays.runs(ordered["fingerprint"])
    return ordered.compress(np.repeat(copies > 1, copies))["span"], ordered.take(firsts)


def sift_later(sightings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Want every span but the first, by key and start, of those with the same fingerprint."""
    places = (sightings["span"][name] for name in ("start", "variant", "doc"))
    ordered = sightings.take(np.lexsort((*places, sightings["fingerprint"])))
    firsts, copies = arrays.runs(ordered["fingerprint"])
    return ordered.take(arrays.expand_ranges(firsts + 1, firsts + copies))[
        "span"
    ], ordered.take(firsts)


def find_spans(
    rows: DataFrame, search: Search, sift: Sift, sightings: float
) -> DataFrame:
    """The key, ``starts``, ``stops`` and number of ``windows`` of each document with wanted spans.

    ``sightings`` is about how many ``search`` makes in all. The rows of a partition must come in a
    repeatable order, so that a task which is run again deals out the same records.
    """
    tasks = estimate_partition_count(
        rows.sparkSession, sightings, RECORDS_PER_BUCKET * BUCKETS_PER_TASK
    )
    buckets = tasks * (int(sightings) // (RECORDS_PER_BUCKET * tasks) + 1)

    def settled(spans: np.ndarray) -> pa.RecordBatch:
        spans = _merge_spans(spans)
        document = arrays.combine(
            *(spans[name].astype(np.uint64) for name in DOCUMENT_KEY)
        )
        return _pack_records(spans, document % buckets)

    def sight(batches: Batches) -> Batches:
        for spans, seen in _buffer_records(
            part for piece in iter_chunks(batches) for part in search(piece)
        ):
            wanted, onward = sift(seen)
            onward["route"] %= buckets
            yield settled(np.concatenate((spans, wanted)))
            yield _pack_records(onward, onward["route"])

    def judge(batches: Batches) -> Batches:
        held = _NO_SIGHTINGS
        for spans, seen in _buffer_records(_unpack_records(batches)):
            wanted, held = sift(np.concatenate((held, seen)))
            yield settled(np.concatenate((spans, wanted)))

    def for_each_bucket(
        packed: DataFrame, work: Callable[[Batches], Batches], schema: str
    ):
        def by_bucket(batches: Batches) -> Batches:
            return chain.from_iterable(map(work, iter_groups(batches, "bucket")))

        dealt = packed.repartitionById(tasks, col("bucket") % tasks)
        return map_batches(dealt.sortWithinPartitions("bucket"), by_bucket, schema)

    judged = for_each_bucket(
        map_batches(rows, sight, _PACKED_SCHEMA), judge, _PACKED_SCHEMA
    )
    return for_each_bucket(judged, _group_spans_by_document, _SPANS_SCHEMA)


def _pack_records(records: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """One row per bucket. A document's records lie together in it, which compresses well."""
    is_settled = records.dtype == SPAN_DTYPE
    document = (records if is_settled else records["span"])["variant"].astype(np.uint32)
    order = np.argsort(bucket.astype(np.uint64) << 32 | document)
    starts, counts = arrays.runs(bucket[order])
    offsets = arrays.lengths_to_offsets(counts) * records.itemsize
    columns = {
        "bucket": bucket[order[starts]].astype(np.int32),
        "settled": np.full(len(starts), is_settled),
        "records": arrays.to_string_array(
            records.take(order).view(np.uint8), offsets, pa.binary()
        ),
    }
    return pa.record_batch(columns)


def _unpack_records(batches: Batches) -> Iterator[np.ndarray]:
    for piece in iter_chunks(batches):
        is_settled = piece["settled"].to_numpy(zero_copy_only=False)
        for kind, rows in ((SPAN_DTYPE, is_settled), (OCCURRENCE_DTYPE, ~is_settled)):
            yield arrays.flatten_bytes(piece["records"].filter(rows))[0].view(kind)


def _buffer_records(parts: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Pool arrays of both kinds into pairs of spans and sightings, a bounded number at a time."""
    pools = {SPAN_DTYPE: [NO_SPANS], OCCURRENCE_DTYPE: [_NO_SIGHTINGS]}
    size = 0

    def drained() -> tuple[np.ndarray, ...]:
        pair = tuple(map(np.concatenate, pools.values()))
        for pool in pools.values():
            del pool[1:]
        return pair

    for part in parts:
        pools[part.dtype].append(part)
        size += len(part)
        if size >= RECORDS_PER_BUCKET // 2:
            yield drained()
            size = 0
    if size:
        yield drained()


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """The spans in order, with those that touch or overlap made one."""
    spans = spans.take(np.lexsort((spans["start"], spans["variant"], spans["doc"])))
    origin = arrays.parent_indices(arrays.runs(spans["doc"], spans["variant"])[1]) << 32
    reach = np.maximum.accumulate(origin + spans["stop"])
    begins = np.flatnonzero(origin + spans["start"] > np.insert(reach, 0, -1)[:-1])
    merged = spans.take(begins)
    merged["stop"] = np.maximum.reduceat(spans["stop"], begins)
    return merged


def _group_spans_by_document(batches: Batches) -> Batches:
    spans = NO_SPANS
    for more, _ in _buffer_records(_unpack_records(batches)):
        spans = _merge_spans(np.concatenate((spans, more)))
    firsts, counts = arrays.runs(spans["doc"], spans["variant"])
    offsets = arrays.lengths_to_offsets(counts)
    columns = {
        **{name: spans[name][firsts] for name in DOCUMENT_KEY},
        "starts": arrays.to_list_array(spans["start"].copy(), offsets),
        "stops": arrays.to_list_array(spans["stop"].copy(), offsets),
        "windows": arrays.segment_sums(spans["stop"] - spans["start"], offsets),
    }
    yield pa.record_batch(columns)
