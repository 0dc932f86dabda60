"""Deduplicate repeated byte strings in a corpus with suffix arrays, keeping the first occurrence.

1. Count anchors over the whole corpus. A window with a unique anchor cannot repeat and is filtered
   out, which leaves highly repetitive text.
2. Split that text into *fragments*, each holding the windows around one anchor. Range-partition and
   sort them by anchor, so equal windows are colocated and a hot anchor is spread across tasks.
3. Build a suffix array for each block of fragments by prefix-free parsing. Equal windows are
   adjacent in it, and all but the earliest are marked as duplicates.
4. The first and last anchor of a block may continue in other blocks, so compare their unmarked
   windows across the corpus by fingerprint.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, struct

from flatledger.llm import arrays, repeats
from flatledger.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
    unpack_rows,
)
from flatledger.llm.prefix_free import build_suffix_array
from flatledger.llm.tasks import (
    Batches,
    batch_udf_column,
    map_batches,
    estimate_partition_count,
    iter_chunks,
    tidy_steps,
    total,
)
from flatledger.llm.words import Words, is_continuation
from flatledger.sources.scratch import materialize

WINDOWS_PER_TASK = 2**27
# Maximum windows per fragment, since periodic text can repeat the same anchor indefinitely.
_FRAGMENT_WINDOWS = 4096
_FRAGMENT_SCHEMA = "seed long, bytes binary, doc long, variant long, start long"
_RESULT_SCHEMA = (
    f"text binary, n_bytes long, n_removed long, removed {repeats.RANGES_TYPE}"
)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    seed: int = 32,
    whole_characters: bool = True,
    report: bool = True,
) -> DataFrame:
    """Remove from ``text`` every substring of ``length`` UTF-8 bytes that also occurs earlier.

    Earlier means under a lower ``doc_id``, or in the same document at a lower offset, so the first
    occurrence is kept. Duplicate rows count as one document and get the same result; different
    texts with the same id are ordered by hash. Substrings never cross documents, may overlap, and
    are matched against the original input. ``seed`` is the anchor length and affects only
    performance.

    With ``whole_characters``, a character that is only partly repeated is kept. Without it, removal
    is byte-exact, and ``text`` is binary because it may no longer be valid UTF-8. ``report`` adds
    ``n_bytes`` (before removal), ``n_removed``, and ``removed`` (maximal zero-based byte ranges).
    """
    joined_df = select_keyed_rows(docs).join(
        _find_duplicate_windows(docs, length, min(seed, length)), DOCUMENT_KEY, "left"
    )
    remove_spans = partial(
        _remove_spans, length=length, whole_characters=whole_characters
    )
    inputs = {
        "text": text_or_empty("row.text"),
        "starts": col("starts"),
        "stops": col("stops"),
    }
    results = batch_udf_column(remove_spans, _RESULT_SCHEMA, **inputs)
    text = results["text"].cast("string" if whole_characters else "binary")
    return unpack_rows(
        joined_df,
        results.withField("text", text) if report else struct(text.alias("text")),
    )


def _find_duplicate_windows(docs: DataFrame, length: int, seed: int) -> DataFrame:
    spark = docs.sparkSession
    window_params = {"length": length, "seed": seed}
    estimated_anchors = (
        2 * total(docs, octet_length(text_or_empty())) / (length - seed + 2)
    )
    with tidy_steps(spark) as persist_result:
        windows_df = repeats.all_windows(docs)
        emit_anchors = partial(_emit_anchor_occurrences, **window_params)
        candidate_spans_df = repeats.find_spans(
            windows_df, emit_anchors, repeats.sift_repeated, estimated_anchors
        )
        candidates_df = materialize(candidate_spans_df, "candidates")
        num_windows = repeats.count_windows(candidates_df)

        texts_df = (
            select_keyed_texts(docs)
            .dropDuplicates(DOCUMENT_KEY)
            .join(candidates_df, DOCUMENT_KEY)
        )
        fragments_df = map_batches(
            texts_df, partial(_extract_fragments, **window_params), _FRAGMENT_SCHEMA
        )
        num_partitions = estimate_partition_count(spark, num_windows, WINDOWS_PER_TASK)
        sorted_df = (
            materialize(fragments_df, "fragments")
            .repartitionByRange(num_partitions, *fragments_df.columns)
            .sortWithinPartitions(fragments_df.columns)
        )
        search = partial(_search_block, length=length)
        return persist_result(
            repeats.find_spans(sorted_df, search, repeats.sift_later, num_windows),
            "later",
        )


def _seed_hashes(data: np.ndarray, seed: int) -> np.ndarray:
    width = min(seed, 8)
    packed_bytes = arrays.keep_low_bytes(
        arrays.sliding_uint64(data)[: len(data) - width + 1], width
    )
    return arrays.window_hashes(arrays.mix64(packed_bytes), seed, width)


def _emit_anchor_occurrences(batch: pa.RecordBatch, length: int, seed: int):
    data, offsets = arrays.flatten_bytes(batch["text"])
    runs = repeats.group_windows_by_anchor(
        batch, data, offsets, length, partial(_seed_hashes, seed=seed)
    )
    spans = repeats.make_spans(batch, offsets, runs.row, runs.start, runs.stop)
    return repeats.NO_SPANS, repeats.make_occurrences(runs.seed, runs.seed, spans)


def _extract_fragments(batches: Batches, length: int, seed: int) -> Batches:
    hash_seeds = partial(_seed_hashes, seed=seed)
    for batch in iter_chunks(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        runs = repeats.group_windows_by_anchor(batch, data, offsets, length, hash_seeds)
        cumulative_gaps = (
            runs.start - arrays.lengths_to_offsets(runs.stop - runs.start)[:-1]
        )
        first, count = arrays.runs(
            runs.row, runs.seed, cumulative_gaps, runs.start // _FRAGMENT_WINDOWS
        )
        row, start, stop = (
            runs.row[first],
            runs.start[first],
            runs.stop[first + count - 1],
        )
        columns = {
            "seed": runs.seed[first].view(np.int64),
            "bytes": arrays.gather_slices(data, start, stop + length - 1),
            **{name: batch[name].take(row) for name in DOCUMENT_KEY},
            "start": start - offsets[row],
        }
        yield pa.record_batch(columns)


def _search_block(block: pa.RecordBatch, length: int):
    """Return a block's duplicate spans and the occurrences that need a cross-block comparison."""
    data, offsets = arrays.flatten_bytes(block["bytes"])
    suffix_array = build_suffix_array(data, offsets, length)
    windows = np.ndarray(len(data) - length + 1, f"V{length}", data, strides=(1,))[
        suffix_array
    ]
    windows = pa.Array.from_buffers(
        pa.binary(length), len(suffix_array), [None, pa.py_buffer(windows)]
    )
    run_ends = pc.run_end_encode(windows).run_ends.to_numpy()
    run_lengths = np.diff(run_ends, prepend=0)

    row = arrays.parent_indices(np.diff(offsets))[suffix_array]
    doc_offsets = offsets[:-1] - block["start"].to_numpy()
    doc_rank, variant_rank = (
        arrays.dense_ranks(block[name].to_numpy()) for name in DOCUMENT_KEY
    )
    key_rank = arrays.dense_ranks(doc_rank << 32 | variant_rank)
    position = ((key_rank << 32) - doc_offsets)[row] + suffix_array
    is_duplicate = position > np.repeat(
        np.minimum.reduceat(position, run_ends - run_lengths), run_lengths
    )
    duplicate_mask = np.zeros(len(data), bool)
    duplicate_mask[suffix_array] = is_duplicate
    duplicates = Words.where(duplicate_mask, data, offsets)
    duplicate_rows = arrays.parent_indices(duplicates.counts)
    spans = repeats.make_spans(
        block, doc_offsets, duplicate_rows, duplicates.starts, duplicates.stops
    )

    seeds = block["seed"].to_numpy().view(np.uint64)
    is_unresolved = ~is_duplicate & np.isin(seeds, seeds[[0, -1]])[row]
    row = row[is_unresolved]
    start = suffix_array[is_unresolved]
    unresolved_spans = repeats.make_spans(block, doc_offsets, row, start, start + 1)
    return spans, repeats.make_occurrences(
        _compute_fingerprints(data, start, length), seeds[row], unresolved_spans
    )


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    packed_bytes = arrays.sliding_uint64(data)
    parts = (
        arrays.keep_low_bytes(packed_bytes[starts + offset], length - offset)
        for offset in range(0, length, 8)
    )
    return reduce(arrays.combine, parts, np.zeros(len(starts), np.uint64))


def _remove_spans(
    batch: pa.RecordBatch, length: int, whole_characters: bool
) -> pa.StructArray:
    data, offsets = arrays.flatten_bytes(batch["text"])
    _, starts, stops = repeats.flatten_spans(batch, offsets)
    remove_mask = arrays.range_mask(starts, stops + length - 1, len(data))
    if whole_characters:
        continuations = np.setdiff1d(
            np.flatnonzero(is_continuation(data)), offsets, assume_unique=True
        )
        while len(
            splits := continuations[
                remove_mask[continuations] != remove_mask[continuations - 1]
            ]
        ):
            remove_mask[splits] = remove_mask[splits - 1] = False
    removals = Words.where(remove_mask, data, offsets)
    n_removed = arrays.segment_sums(removals.stops - removals.starts, removals.offsets)
    doc_offsets = np.repeat(offsets[:-1], removals.counts)
    removed = arrays.to_struct_array(
        start=removals.starts - doc_offsets, stop=removals.stops - doc_offsets
    )
    return arrays.to_struct_array(
        text=arrays.to_string_array(
            data[~remove_mask],
            offsets - arrays.lengths_to_offsets(n_removed),
            pa.binary(),
        ),
        n_bytes=np.diff(offsets),
        n_removed=n_removed,
        removed=arrays.to_list_array(removed, removals.offsets),
    )
