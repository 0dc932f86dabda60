"""Detect benchmark contamination in training documents.

Benchmark items are stored in a BM25 index of word bigrams, lowercased and stripped of punctuation.
Every passage of every document is used as a query, and block-max WAND retrieves all items above
the threshold. Each candidate is then verified by comparing the text around the matching passages
with the item's question and answer. The index is broadcast in shards of bounded size, with one
pass over the corpus per shard.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from flatledger.llm import arrays
from flatledger.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_rows,
    unpack_rows,
    valid_utf8_text,
)
from flatledger.llm.tasks import batch_udf_column, tidy_steps, with_group_aggregates
from flatledger.llm.wand import InvertedIndex
from flatledger.llm.words import extract_lowercase_words
from flatledger.sources.scratch import materialize

BM25_K1, BM25_B = 1.2, 0.75
TERM_WORDS = 2
PASSAGE_WORDS, PASSAGE_STRIDE = 64, 44
# Impact scores are integers, scaled so that every item has this retrieval threshold.
_THRESHOLD = 2**16
_METRIC_FIELDS = [
    ("score", "f8"),
    ("question_overlap", "f8"),
    ("answer_overlap", "f8"),
    ("verdict", "O"),
]


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for candidate retrieval and leak verification.

    A passage retrieves an item if its score reaches ``item_share`` of the item's self-score, or
    ``enough_terms`` times the item's mean term weight. The question or answer *matches* if at
    least ``min_overlap`` of its words are covered by n-grams of length ``run_words`` that occur
    near such a passage. The item has leaked if the matching parts have at least ``min_words``
    covered words in total (impossible for a shorter item), or if ``excerpt_words`` consecutive
    words of the item appear.
    """

    item_share: float = 0.4
    enough_terms: int = 7
    run_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 10
    excerpt_words: int = 13


@dataclass(frozen=True)
class _IndexShard:
    index: InvertedIndex
    item_ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    question_words: np.ndarray


def with_last_sentence_as_answer(benchmark: DataFrame) -> DataFrame:
    """Build items from ``item_id`` and ``text``, splitting off the last sentence as the answer."""
    text = valid_utf8_text()
    question = regexp_extract(text, r"(?s)^.*[.?!\n]\s(?=\s*+\S)", 0)
    answer = substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    shard_words: int = 2**20,
) -> DataFrame:
    """Add a ``contaminated`` flag and an array of detected ``leaks`` to each document.

    ``items`` has ``item_id``, ``question`` and ``answer`` columns; null text is treated as empty
    and rows are deduplicated. Each leak contains the ``item_id``, the best passage's ``score`` as
    a multiple of the threshold, the ``question_overlap`` and ``answer_overlap`` (0 for an empty
    part), and a ``verdict``: ``question_and_answer``, ``question``, ``answer`` or ``excerpt``.
    Empty documents are never flagged, and nothing is flagged if ``items`` is empty.

    Items are collected and broadcast in shards of about ``shard_words`` words. BM25 statistics are
    computed over all items, so the shard size does not affect the result.
    """
    is_contaminated = (size("leaks") > 0).alias("contaminated")
    return unpack_rows(
        _with_leaks(docs, items, rule, shard_words), struct(is_contaminated, "leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    shard_words: int = 2**20,
) -> DataFrame:
    """Drop contaminated documents and return the remaining rows unchanged."""
    return (
        _with_leaks(docs, items, rule, shard_words)
        .where(size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule, shard_words: int
) -> DataFrame:
    """Return each document as ``row`` with its ``leaks``, joining in those from extra shards."""
    spark = items.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = (
        f"array<struct<item_id: {id_type}, score: double, question_overlap: double,"
        " answer_overlap: double, verdict: string>>"
    )
    with tidy_steps(spark) as persist_result:
        entries, keyed_docs = _build_index_entries(items), select_keyed_rows(docs)
        num_entries, num_terms = entries.agg(F.count("*"), F.sum(size("terms"))).first()
        postings = _build_bm25_postings(
            entries, num_entries, (num_terms or 1) / (num_entries or 1)
        )
        num_shards = math.ceil((num_terms or 1) / shard_words)

        def search_shard(shard_id: int) -> Column:
            in_shard = pmod(xxhash64("entry"), lit(num_shards)) == shard_id
            shard = _build_shard(
                entries.where(in_shard), postings.where(in_shard), rule
            )
            batch_fn = partial(
                _search_batch, shard=spark.sparkContext.broadcast(shard), rule=rule
            )
            return batch_udf_column(
                batch_fn, return_type, text=valid_utf8_text("row.text")
            )

        shard_results = [
            materialize(
                keyed_docs.select(
                    *DOCUMENT_KEY, explode(search_shard(shard_id)).alias("leak")
                ),
                "leaks",
            )
            for shard_id in range(1, num_shards)
        ]
        leaks = search_shard(0)
        if shard_results:
            leaks_agg = collect_list("leak").alias("further")
            extra_leaks = (
                reduce(DataFrame.union, shard_results)
                .distinct()
                .groupBy(DOCUMENT_KEY)
                .agg(leaks_agg)
            )
            keyed_docs = keyed_docs.join(
                persist_result(extra_leaks, "leaks"), DOCUMENT_KEY, "left"
            )
            leaks = concat(leaks, coalesce("further", array()))
    return keyed_docs.select("row", sort_array(array_distinct(leaks)).alias("leaks"))


def _build_index_entries(items: DataFrame) -> DataFrame:
    """Deduplicate and tokenize items, assign ``entry`` ids, and drop items with no terms."""
    text_cols = {name: valid_utf8_text(name) for name in ("question", "answer")}
    distinct_items = (
        items.select("item_id", *text_cols).withColumns(text_cols).distinct()
    )
    return_type = "words array<long>, terms array<long>, question_words long"
    tokens = batch_udf_column(
        _tokenize_items,
        return_type,
        question=col("question"),
        text=concat_ws(" ", *text_cols),
    )
    entries = distinct_items.select("item_id", tokens.alias("split")).select(
        "item_id", "split.*"
    )
    entries_with_id = entries.withColumn("entry", monotonically_increasing_id())
    return materialize(entries_with_id, "items").where(size("terms") > 0)


def _tokenize_items(batch: pa.RecordBatch) -> pa.StructArray:
    words = extract_lowercase_words(batch["text"])
    hashes = words.hashes()
    starts = words.offsets[:-1]
    term_counts = np.maximum(words.counts - TERM_WORDS + 1, 0)
    terms = arrays.window_hashes(hashes, TERM_WORDS)[
        arrays.expand_ranges(starts, starts + term_counts)
    ]
    return arrays.to_struct_array(
        words=arrays.to_list_array(hashes.view(np.int64), words.offsets),
        terms=arrays.to_list_array(
            terms.view(np.int64), arrays.lengths_to_offsets(term_counts)
        ),
        question_words=extract_lowercase_words(batch["question"]).counts,
    )


def _build_bm25_postings(
    entries: DataFrame, num_entries: int, mean_length: float
) -> DataFrame:
    term_counts = (
        entries.select(
            "entry", size("terms").alias("length"), explode("terms").alias("term")
        )
        .groupBy("entry", "length", "term")
        .agg(F.count("*").alias("frequency"))
    )
    doc_freq = col("holders")
    term_freq = col("frequency")
    idf = log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / mean_length)
    weight = idf * term_freq * (BM25_K1 + 1) / (term_freq + length_norm)
    term_stats = with_group_aggregates(
        term_counts, "term", F.count("*").alias("holders")
    )
    return materialize(
        term_stats.select("term", "entry", weight.alias("weight")), "postings"
    )


def _build_shard(
    entries: DataFrame, postings: DataFrame, rule: ContaminationRule
) -> _IndexShard:
    items = entries.drop("terms").toArrow().sort_by("entry")
    term, entry, weight = (column.to_numpy() for column in postings.toArrow().columns)
    entry = np.searchsorted(items["entry"].to_numpy(), entry)
    score_fraction = np.minimum(rule.item_share, rule.enough_terms / np.bincount(entry))
    thresholds = np.bincount(entry, weight) * score_fraction
    impacts = np.ceil((weight / thresholds[entry] * _THRESHOLD).round(3)).astype(
        np.int64
    )
    words, offsets = arrays.flatten_lists(items["words"].combine_chunks())
    return _IndexShard(
        InvertedIndex.build(term.view(np.uint64), entry, impacts),
        items["item_id"].combine_chunks(),
        words.view(np.uint64),
        offsets,
        items["question_words"].to_numpy(),
    )


def _search_batch(
    batch: pa.RecordBatch, shard, rule: ContaminationRule
) -> pa.ListArray:
    shard = shard.value
    words = extract_lowercase_words(batch["text"])
    hashes = words.hashes()
    row, start, entry, score = _retrieve_candidates(shard.index, hashes, words.offsets)
    leak_idx, metrics = [], []
    for first, count in zip(*arrays.runs(row, entry)):
        doc_hashes = hashes[words.offsets[row[first]] : words.offsets[row[first] + 1]]
        starts = start[first : first + count]
        context_idx = np.unique(
            arrays.expand_ranges(starts - PASSAGE_WORDS, starts + 2 * PASSAGE_WORDS)
        )
        context_idx = context_idx[(context_idx >= 0) & (context_idx < len(doc_hashes))]
        context = np.insert(
            doc_hashes[context_idx], np.flatnonzero(np.diff(context_idx) > 1) + 1, 0
        )
        item = shard.words[
            shard.offsets[entry[first]] : shard.offsets[entry[first] + 1]
        ]
        *overlaps, verdict = _verify_candidate(
            item, shard.question_words[entry[first]], context, rule
        )
        if verdict:
            leak_idx.append(first)
            metrics.append(
                (score[first : first + count].max() / _THRESHOLD, *overlaps, verdict)
            )
    metrics = np.array(metrics, _METRIC_FIELDS)
    leaks = arrays.to_struct_array(
        item_id=shard.item_ids.take(entry[leak_idx]),
        **{name: metrics[name] for name, dtype in _METRIC_FIELDS if dtype == "f8"},
        verdict=pa.array(metrics["verdict"], pa.string()),
    )
    return arrays.to_list_array(
        leaks, np.searchsorted(row[leak_idx], np.arange(len(batch) + 1))
    )


def _retrieve_candidates(index: InvertedIndex, hashes: np.ndarray, offsets: np.ndarray):
    """Return each candidate's row, passage start, entry and score, sorted by row and entry."""
    passage_counts = -(-np.diff(offsets) // PASSAGE_STRIDE)
    row = arrays.parent_indices(passage_counts)
    start = arrays.expand_ranges(0, passage_counts) * PASSAGE_STRIDE
    stop = (
        np.minimum(offsets[row] + start + PASSAGE_WORDS, offsets[row + 1])
        - TERM_WORDS
        + 1
    )
    position, term = arrays.lookup_hashes(
        index.terms, arrays.window_hashes(hashes, TERM_WORDS)
    )
    low = np.searchsorted(position, offsets[row] + start)
    high = np.searchsorted(position, stop)
    queries = arrays.parent_indices(high - low), term[arrays.expand_ranges(low, high)]
    passage, entry, score = index.search(*queries, _THRESHOLD)
    order = np.lexsort((entry, row[passage]))
    return row[passage[order]], start[passage[order]], entry[order], score[order]


def _verify_candidate(
    item: np.ndarray, question_length: int, context: np.ndarray, rule: ContaminationRule
):
    """Return the question overlap, answer overlap and verdict (``None`` if there is no leak)."""
    parts = {"question": item[:question_length], "answer": item[question_length:]}
    match_counts = {
        name: _count_matched_words(part, context, rule.run_words)
        for name, part in parts.items()
    }
    overlaps = {
        name: match_counts[name] / max(len(part), 1) for name, part in parts.items()
    }
    matched_parts = [name for name in parts if overlaps[name] >= rule.min_overlap]
    if sum(match_counts[name] for name in matched_parts) >= rule.min_words:
        return *overlaps.values(), "_and_".join(matched_parts)
    has_excerpt = len(item) >= rule.excerpt_words and _count_matched_words(
        item, context, rule.excerpt_words
    )
    return *overlaps.values(), "excerpt" if has_excerpt else None


def _count_matched_words(part: np.ndarray, context: np.ndarray, ngram_size: int) -> int:
    """Count words of ``part`` in n-grams shared with ``context``, capping n at ``len(part)``."""
    length = min(ngram_size, len(part))
    part_ngrams, context_ngrams = (
        arrays.window_hashes(words, length) for words in (part, context)
    )
    starts = np.flatnonzero(np.isin(part_ngrams, context_ngrams))
    return np.count_nonzero(arrays.range_mask(starts, starts + length, len(part)))
