"""Remove all occurrences of repeated word sequences in a corpus, using level-wise doubling.

A long window can repeat only if every shorter one inside it does. Short windows are counted first,
and only those that repeat are doubled in length and counted again, until the full length is reached
or no candidates remain. Only the first level scans the whole corpus, and it counts just the anchors
of the full windows: about one in fourteen with the defaults.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from flatledger.llm import arrays, repeats
from flatledger.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_rows,
    text_or_empty,
    unpack_rows,
)
from flatledger.llm.tasks import batch_udf_column, tidy_steps, total
from flatledger.llm.words import Words, split_on_whitespace, translate
from flatledger.sources.scratch import materialize

# Deliberately lower than in typical prose, so that first-level buckets stay small enough.
_BYTES_PER_WORD = 4
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_RESULT_SCHEMA = (
    f"text string, n_words long, n_removed long, removed {repeats.RANGES_TYPE}"
)


def remove_repeated_words(
    docs: DataFrame, window: int = 35, seed: int = 9, keep_spacing: bool = True
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs elsewhere in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including the first and those within one document, so a duplicated row loses all its
    words unless it is shorter than a window. Sequences are matched against the original input by
    64-bit fingerprint; one that reaches the last level has a collision probability of about 1 in
    10^13. ``seed`` is the sequence length at the first level and affects only performance.

    Adds ``n_words`` (before removal), ``n_removed``, and ``removed`` (zero-based word index
    ranges). Remaining words keep their trailing whitespace, or are joined by a single space if
    ``keep_spacing`` is false.
    """
    joined_df = select_keyed_rows(docs).join(
        _find_repeated_windows(docs, window, min(seed, window)), DOCUMENT_KEY, "left"
    )
    remove_spans = partial(_remove_spans, window=window, keep_spacing=keep_spacing)
    inputs = {
        "text": text_or_empty("row.text"),
        "starts": col("starts"),
        "stops": col("stops"),
    }
    return unpack_rows(
        joined_df, batch_udf_column(remove_spans, _RESULT_SCHEMA, **inputs)
    )


def _find_repeated_windows(docs: DataFrame, window: int, seed: int) -> DataFrame:
    candidates_df = repeats.all_windows(docs)
    estimated_words = total(docs, octet_length(text_or_empty())) / _BYTES_PER_WORD
    estimated_occurrences = 2 * estimated_words / (window - seed + 2)
    with tidy_steps(docs.sparkSession) as persist_result:
        for length in accumulate(arrays.doubling_steps(seed, window), initial=seed):
            search = partial(_extend_anchors, window=window, seed=seed, length=length)
            spans_df = repeats.find_spans(
                candidates_df, search, repeats.sift_repeated, estimated_occurrences
            )
            repeated_df = persist_result(spans_df, "survivors")
            if length == window or not (
                estimated_occurrences := repeats.count_windows(repeated_df)
            ):
                break
            texts_df = candidates_df.select(*DOCUMENT_KEY, "text")
            candidates_df = materialize(
                texts_df.join(repeated_df, DOCUMENT_KEY), "candidates"
            )
    return repeated_df


def _extend_anchors(batch: pa.RecordBatch, window: int, seed: int, length: int):
    """Emit an occurrence for each candidate window's anchor, extended to ``length`` words.

    The anchor is extended to the right until it reaches the end of the window, then to the left.
    Windows in which it only needs to extend to the right share one occurrence.
    """
    words = split_on_whitespace(batch["text"])
    hashes = words.hashes()
    max_offset = window - length
    hash_seeds = partial(arrays.window_hashes, length=seed)
    runs = repeats.group_windows_by_anchor(
        batch, hashes, words.offsets, window, hash_seeds
    )
    shared_start = np.clip(runs.anchor - max_offset, runs.start, runs.stop - 1)
    run_idx = arrays.parent_indices(shared_start + 1 - runs.start)
    start = arrays.expand_ranges(runs.start, shared_start + 1)
    stop = np.where(start == shared_start[run_idx], runs.stop[run_idx], start + 1)
    fingerprints = arrays.window_hashes(hashes, length)[
        np.minimum(runs.anchor[run_idx], start + max_offset)
    ]
    spans = repeats.make_spans(batch, words.offsets, runs.row[run_idx], start, stop)
    return repeats.NO_SPANS, repeats.make_occurrences(
        fingerprints, runs.seed[run_idx], spans
    )


def _remove_spans(
    batch: pa.RecordBatch, window: int, keep_spacing: bool
) -> pa.StructArray:
    words = split_on_whitespace(batch["text"])
    data, offsets = arrays.flatten_bytes(batch["text"])
    _, starts, stops = repeats.flatten_spans(batch, words.offsets)
    remove_mask = arrays.range_mask(starts, stops + window - 1, len(words.starts))
    removals = Words.where(remove_mask, remove_mask, words.offsets)
    row = arrays.parent_indices(removals.counts)
    if keep_spacing:
        byte_stops = np.minimum(
            np.append(words.starts, len(data))[removals.stops], offsets[row + 1]
        )
        keep_byte_mask = ~arrays.range_mask(
            words.starts[removals.starts], byte_stops, len(data)
        )
        lengths = np.diff(offsets) - arrays.segment_sums(
            byte_stops - words.starts[removals.starts], removals.offsets
        )
    else:
        kept_word_idx = np.flatnonzero(~remove_mask)
        kept_offsets = np.searchsorted(kept_word_idx, words.offsets)
        stops = words.stops[kept_word_idx] + 1
        stops[kept_offsets[kept_offsets > 0] - 1] -= 1
        keep_byte_mask = arrays.range_mask(
            words.starts[kept_word_idx], stops, len(data)
        )
        lengths = arrays.segment_sums(stops - words.starts[kept_word_idx], kept_offsets)
        data = translate(data, _WHITESPACE_TO_SPACE)
    doc_offsets = words.offsets[row]
    removed = arrays.to_struct_array(
        start=removals.starts - doc_offsets, stop=removals.stops - doc_offsets
    )
    return arrays.to_struct_array(
        text=arrays.to_string_array(
            data[keep_byte_mask], arrays.lengths_to_offsets(lengths)
        ),
        n_words=words.counts,
        n_removed=arrays.segment_sums(
            removals.stops - removals.starts, removals.offsets
        ),
        removed=arrays.to_list_array(removed, removals.offsets),
    )
