"""Detect toxic passages and estimate the probability that a document is toxic.

1. Words and their stems are scored by the log-odds of occurring in a toxic document, under a
   Dirichlet prior centred on the corpus (Monroe, Colaresi and Quinn, "Fightin' words", 2008).
   Significant terms form the lexicon, and all other words get a small negative score.
2. A linear scan finds all maximal scoring segments of each text, called *passages*.
3. In clean text, passages occur at a constant rate with exponentially distributed scores, so the
   maximum follows a Gumbel distribution (Karlin and Altschul, 1990 and 1993). This gives each
   passage an E-value: the expected number of passages scoring at least as high in a clean text of
   the same length. A document's *evidence* is the sum of -ln E over its passages with E below 1,
   and logistic regression maps it to a probability.

Steps 2 and 3 are fitted on leave-one-out scores, which exclude each example's own term counts.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_repeat,
    broadcast,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from flatledger.llm import arrays, hyperminhash
from flatledger.llm.documents import valid_utf8_text, with_result_columns
from flatledger.llm.segments import maximal_segments
from flatledger.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    batch_udf_column,
    map_batches,
    iter_chunks,
    tidy_steps,
)
from flatledger.llm.words import Words, extract_lowercase_words, is_continuation
from flatledger.sources.scratch import materialize

THRESHOLD = 0.3
STEM_BYTES = range(4, 9)
# Prior strength, expressed as a pseudocount added to each term.
PRIOR_USES = 2.0
# Minimum log-odds and log-likelihood ratio (against chance) for a term to enter the lexicon.
MIN_LOG_ODDS, MIN_SIGNIFICANCE = 2.0, 7.0
OTHER_WORD_SCORE = -0.03

# Lower bound on counts, to avoid log(0).
_EPSILON = 1e-9
_DEDUP_BANDING = hyperminhash.Banding(width=4, count=16)
_SCAN_SCHEMA = (
    "n_words long, passages array<struct<start: long, stop: long, log_odds: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes with their counts in toxic and clean examples.

    A word is counted once per example regardless of repeats, and a stem once per distinct word.
    """

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def log_odds(
        self, term_ids: np.ndarray, held_out_toxic=0, held_out_clean=0
    ) -> np.ndarray:
        """Return each term's log-odds excluding the held-out counts, or 0 if not significant."""
        toxic = (self.toxic[term_ids] - held_out_toxic).clip(_EPSILON)
        clean = (self.clean[term_ids] - held_out_clean).clip(_EPSILON)
        log_odds, significance = _term_statistics(
            toxic, clean, self.toxic_share, np.log
        )
        return np.where(
            (log_odds >= MIN_LOG_ODDS) & (significance >= MIN_SIGNIFICANCE), log_odds, 0
        )


@dataclass(frozen=True)
class BackgroundModel:
    """Null model for clean text: the passage ``rate`` per word and exponential score ``decay``."""

    rate: float
    decay: float

    def significant(self, scan: Column) -> Column:
        """Return the passages with an E-value below 1, adding -ln E as the ``surprise`` field."""
        passages = scan["passages"]
        log_expected = F.log(self.rate * scan["n_words"])

        def add_surprise(passage: Column, log_expected: Column) -> Column:
            surprise = self.decay * (passage["log_odds"] - MIN_LOG_ODDS) - log_expected
            return passage.withField("surprise", surprise)

        scored = zip_with(
            passages, array_repeat(log_expected, F.size(passages)), add_surprise
        )
        return F.filter(scored, lambda passage: passage["surprise"] > 0)

    def evidence(self, scan: Column) -> Column:
        """Sum ``surprise`` over the significant passages."""
        return _array_sum(self.significant(scan)["surprise"])


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its background model for clean text, and the logistic regression coefficients."""

    lexicon: Lexicon
    background: BackgroundModel
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Train on the documents that have a ``doc_id`` and ``toxic`` (0 or 1) row in ``labels``.

    Up to ``max_examples`` labelled ids are sampled by hash, and the lexicon is capped at
    ``max_terms``. These two limits bound all broadcast and collected data. Null labels are ignored,
    and conflicting labels resolve to toxic. Each group of near-duplicates is weighted as one
    example. With no examples, the model gives every text a low score.
    """
    with tidy_steps(docs.sparkSession):
        examples = _sample_training_examples(docs, labels, max_examples)
        lexicon = _learn_lexicon(examples, max_terms)
        scan_fn = partial(
            _scan, lexicon=docs.sparkSession.sparkContext.broadcast(lexicon)
        )
        scan = batch_udf_column(
            scan_fn, _SCAN_SCHEMA, text=col("text"), left_out=col("toxic")
        )
        scans = materialize(
            examples.select("toxic", "weight", scan.alias("scan")), "scans"
        )
        background = _fit_background(scans.where("toxic = 0"))
        train_df = scans.select(
            log1p(background.evidence(col("scan"))), "toxic", "weight"
        )
        coefs = _fit_logistic(
            *(column.to_numpy() for column in train_df.toArrow().columns)
        )
    return ToxicityModel(lexicon, background, *coefs)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability as ``score`` and the significant passages as ``passages``.

    Each passage has zero-based ``start`` and ``stop`` character offsets, ``log_odds`` and
    ``surprise``. Texts with no passages, including empty and null texts, get the lowest score.
    """
    return with_result_columns(docs, _prediction_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    return docs.where(_prediction_column(docs, model)["score"] < threshold)


def _prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    scan_fn = partial(
        _scan, lexicon=docs.sparkSession.sparkContext.broadcast(model.lexicon)
    )
    scan = batch_udf_column(
        scan_fn, _SCAN_SCHEMA, text=valid_utf8_text(), left_out=lit(-1)
    )
    logit = model.intercept + model.slope * log1p(model.background.evidence(scan))
    passages = model.background.significant(scan)
    return struct((1 / (1 + exp(-logit))).alias("score"), passages.alias("passages"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and return their ``text``, ``toxic`` and ``weight`` columns."""
    labels = labels.dropna(subset=["doc_id", "toxic"])
    (num_ids,) = labels.agg(approx_count_distinct("doc_id")).first()
    hash_bucket = pmod(xxhash64("doc_id"), lit(num_ids + 1))
    sampled_labels = (
        labels.where(hash_bucket < 2 * max_examples)
        .groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") != 0).cast("int")).alias("toxic"))
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(valid_utf8_text()).alias("text"))
        .withColumn("registers", hyperminhash.sketch(col("text"), 3)["registers"])
    )
    examples = materialize(labelled_docs, "examples")
    weights = (
        _DEDUP_BANDING.explode(examples, "doc_id")
        .withColumn("copies", count("*").over(Window.partitionBy("band")))
        .groupBy("doc_id")
        .agg((1 / F.max("copies")).alias("weight"))
    )
    weighted_examples = examples.join(
        broadcast(materialize(weights, "weights")), "doc_id"
    )
    return weighted_examples.select("text", "toxic", "weight")


def _term_statistics(toxic, clean, base_rate: float, log):
    """Return a term's smoothed log-odds and log-likelihood ratio. Accepts arrays or columns."""
    odds = (toxic / base_rate + PRIOR_USES) / (clean / (1 - base_rate) + PRIOR_USES)
    total = toxic + clean
    return log(odds), toxic * log(toxic / total / base_rate) + clean * log(
        clean / total / (1 - base_rate)
    )


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Select the terms that are significant, or could be with one clean occurrence held out."""
    class_totals = dict(examples.groupBy("toxic").sum("weight").collect())
    base_rate = (class_totals.get(1, 0) + 1) / (sum(class_totals.values()) + 2)
    toxic = col("toxic")
    clean = greatest(col("clean") - 1, lit(_EPSILON))
    log_odds, significance = _term_statistics(toxic, clean, base_rate, F.log)
    top_terms = (
        map_batches(examples, _count_terms, "term long, toxic float, clean float")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((log_odds >= MIN_LOG_ODDS) & (significance >= MIN_SIGNIFICANCE))
        .orderBy(significance.desc(), "term")
        .limit(max_terms)
    )
    terms, toxic, clean = (column.to_numpy() for column in top_terms.toArrow().columns)
    order = np.argsort(terms.view(np.uint64))
    return Lexicon(terms.view(np.uint64)[order], toxic[order], clean[order], base_rate)


def _extract_terms(
    words: Words,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each word's id, plus (word ids, term hashes) for whole words and each stem length."""
    unique_hashes, word_ids = np.unique(words.hashes(), return_inverse=True)
    positions = np.empty(len(unique_hashes), np.int64)
    positions[word_ids] = np.arange(len(word_ids))
    prefixes = arrays.sliding_uint64(words.data)[words.starts[positions]]
    lengths = words.stops[positions] - words.starts[positions]
    term_groups = [(np.arange(len(unique_hashes)), unique_hashes)]
    for size in STEM_BYTES:
        eligible_ids = np.flatnonzero(lengths >= size)
        term_groups.append(
            (
                eligible_ids,
                arrays.mix64(arrays.keep_low_bytes(prefixes[eligible_ids], size)),
            )
        )
    return word_ids, term_groups


def _count_terms(batches: Batches) -> Batches:
    for batch in iter_chunks(batches, 4 * CHUNK_BYTES):
        words = extract_lowercase_words(batch["text"])
        word_ids, term_groups = _extract_terms(words)
        pairs = np.sort(word_ids << 32 | arrays.parent_indices(words.counts))
        pair_words, rows = np.divmod(pairs[arrays.runs(pairs)[0]], 2**32)
        toxic = batch["toxic"].to_numpy()[rows]
        weight = batch["weight"].to_numpy()[rows]
        doc_freqs = np.bincount(pair_words, weight * toxic), np.bincount(
            pair_words, weight * (1 - toxic)
        )
        for eligible_ids, hashes in term_groups:
            terms, term_ids = np.unique(hashes, return_inverse=True)
            counts = (
                np.bincount(term_ids, freqs[eligible_ids]).astype(np.float32)
                for freqs in doc_freqs
            )
            yield pa.record_batch(
                [terms.view(np.int64), *counts], ["term", "toxic", "clean"]
            )


def _score_words(
    words: Words, lexicon: Lexicon, held_out_labels: np.ndarray
) -> np.ndarray:
    """Return the maximum log-odds over each word's terms.

    Each text's own counts are subtracted from the class in ``held_out_labels``, unless it is -1.
    """
    word_ids, term_groups = _extract_terms(words)
    rows = arrays.parent_indices(words.counts)
    scores = np.zeros(len(word_ids))
    for eligible_ids, hashes in term_groups:
        matched, lexicon_indices = arrays.lookup_hashes(lexicon.terms, hashes)
        word_to_term = np.full(len(term_groups[0][0]), -1)
        word_to_term[eligible_ids[matched]] = lexicon_indices
        hits = np.flatnonzero((word_to_term >= 0)[word_ids])
        term_ids = word_to_term[word_ids[hits]]
        labels = held_out_labels[rows[hits]]
        first_hits = np.unique(word_ids[hits] << 32 | rows[hits], return_index=True)[1]
        term_row_ids = arrays.dense_ranks(term_ids << 32 | rows[hits])
        own_counts = np.bincount(term_row_ids[first_hits])[term_row_ids]
        log_odds = lexicon.log_odds(
            term_ids, own_counts * (labels == 1), own_counts * (labels == 0)
        )
        scores[hits] = np.maximum(scores[hits], log_odds)
    return scores


def _scan(batch: pa.RecordBatch, lexicon) -> pa.StructArray:
    """Find each text's passages, collapsing the words between hits into one negative score."""
    words = extract_lowercase_words(batch["text"])
    scores = _score_words(words, lexicon.value, batch["left_out"].to_numpy())
    hits = np.flatnonzero(scores)
    gap_scores = (np.diff(hits, append=len(scores)) - 1) * OTHER_WORD_SCORE
    score_pairs = np.column_stack((scores[hits], gap_scores))
    hit_offsets = np.searchsorted(hits, words.offsets)
    passages = [
        (hit_offsets[row] + start // 2, hit_offsets[row] + stop // 2, score)
        for row in np.flatnonzero(np.diff(hit_offsets))
        for start, stop, score in maximal_segments(
            score_pairs[hit_offsets[row] : hit_offsets[row + 1]].flat
        )
    ]
    spans = np.array(passages, [("first", "i8"), ("last", "i8"), ("score", "f8")])
    offsets = np.searchsorted(spans["first"], hit_offsets)
    continuation_positions = np.flatnonzero(is_continuation(words.data))
    lengths = pc.utf8_length(batch["text"]).to_numpy()
    text_starts = np.repeat(arrays.lengths_to_offsets(lengths)[:-1], np.diff(offsets))
    start, stop = (
        byte_offsets
        - np.searchsorted(continuation_positions, byte_offsets)
        - text_starts
        for byte_offsets in (
            words.starts[hits[spans["first"]]],
            words.stops[hits[spans["last"]]],
        )
    )
    structs = arrays.to_struct_array(start=start, stop=stop, log_odds=spans["score"])
    return arrays.to_struct_array(
        n_words=words.counts, passages=arrays.to_list_array(structs, offsets)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _fit_background(clean_scans: DataFrame) -> BackgroundModel:
    """Fit by maximum likelihood, smoothed with a prior of one passage in 1,000 additional words."""
    weight = col("weight")
    scores = col("scan.passages.log_odds")
    metrics = col("scan.n_words"), F.size(scores), _array_sum(scores)
    totals = clean_scans.agg(*(F.sum(weight * metric) for metric in metrics)).first()
    num_words, num_passages, total_score = (value or 0 for value in totals)
    excess = total_score - MIN_LOG_ODDS * num_passages
    return BackgroundModel(
        rate=(num_passages + 1) / (num_words + 1000),
        decay=(num_passages + 1) / (excess + 1),
    )


def _fit_logistic(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> list[float]:
    """Fit the logistic regression intercept and slope using damped Newton steps.

    A weak L2 penalty shrinks the fit towards a prior with a low intercept and a positive slope.
    """
    design = np.column_stack((np.ones(len(x)), x))
    prior = np.array([-3.0, 1.5])
    l2_penalty = 0.1
    coefs = prior.copy()
    for _ in range(100):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (weight * (label - probs)) - l2_penalty * (coefs - prior)
        hessian = (
            design.T * (weight * probs * (1 - probs))
        ) @ design + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs += step / max(1, np.abs(step).max())
    return coefs.round(9).tolist()
