"""Brute-force reference implementations of the operators, over lists of IDs and texts."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

from xxhash import xxh64


def _nulls_last_key(doc_id):
    return math.inf if doc_id is None else doc_id


def _mask_to_ranges(mask):
    ranges, offset = [], 0
    for is_set, run in groupby(mask):
        length = len(list(run))
        ranges += [{"start": offset, "stop": offset + length}] * is_set
        offset += length
    return ranges


def _split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_remove_repeated_words(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(_split_words(text))
    )
    for doc_id, text in rows:
        words = _split_words(text)
        removal_mask = [False] * len(words)
        for i, ngram in enumerate(get_ngrams(words)):
            if counts[ngram] > 1:
                removal_mask[i : i + window] = [True] * window
        yield {
            "doc_id": doc_id,
            "text": " ".join(
                word for word, is_removed in zip(words, removal_mask) if not is_removed
            ),
            "n_words": len(words),
            "n_removed": sum(removal_mask),
            "removed": _mask_to_ranges(removal_mask),
        }


def reference_remove_repeated_bytes(rows, length):
    def get_doc_key(doc_id, data):
        return _nulls_last_key(doc_id), int.from_bytes(
            xxh64(data, seed=42).digest(), signed=True
        )

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in sorted(encoded, key=lambda row: get_doc_key(*row)):
        doc_key, removal_mask = get_doc_key(doc_id, data), [False] * len(data)
        for i in range(len(data) - length + 1):
            if first_seen.setdefault(data[i : i + length], (doc_key, i)) != (
                doc_key,
                i,
            ):
                removal_mask[i : i + length] = [True] * length
        yield {
            "doc_id": doc_id,
            "text": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
            "n_bytes": len(data),
            "n_removed": sum(removal_mask),
            "removed": _mask_to_ranges(removal_mask),
        }


def shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def near_duplicates(rows, size, threshold):
    shingle_sets = [shingles(text, size) for _, text in rows]
    min_jaccard = Fraction(str(threshold))
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= min_jaccard * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        component_id = min(
            (row[0] for row, row_label in zip(rows, labels) if row_label == label),
            key=_nulls_last_key,
        )
        yield {
            "doc_id": doc_id,
            "n_shingles": len(doc_shingles),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }


def maximal_segments(scores, offset=0):
    spans = combinations(range(len(scores) + 1), 2)
    candidates = [
        (sum(scores[start:stop]), start - stop, -start) for start, stop in spans
    ]
    score, neg_length, neg_start = max(candidates, default=(0, 0, 0))
    if score <= 0:
        return []
    start, stop = -neg_start, -neg_start - neg_length
    return [
        *maximal_segments(scores[:start], offset),
        (offset + start, offset + stop, score),
        *maximal_segments(scores[stop:], offset + stop),
    ]


def score_best_segmentation(text, piece_scores):
    """Return the log-probability and token count of the best segmentation of the whole text.

    Runs Viterbi over character positions, breaking ties by fewest tokens.
    """
    unk_score = min(piece_scores.values()) - 10
    max_piece_length = max(map(len, piece_scores))
    best = [(0.0, 0)]
    for stop in range(1, len(text) + 1):
        candidates = [
            (best[-1][0] + unk_score, best[-1][1] - len(text[stop - 1].encode()))
        ]
        candidates += [
            (best[start][0] + piece_scores[text[start:stop]], best[start][1] - 1)
            for start in range(max(stop - max_piece_length, 0), stop)
            if text[start:stop] in piece_scores
        ]
        best.append(max(candidates))
    return best[-1][0], -best[-1][1]


def top_inner_products(queries, candidates, k, exclude_own=True):
    def get_valid_vectors(rows):
        return [
            (row_id, tuple(v)) for row_id, v in rows if v is not None and None not in v
        ]

    for query_id, query in set(get_valid_vectors(queries)):
        scored = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in get_valid_vectors(candidates)
            if not exclude_own or vec_id != query_id
        ]
        scored.sort(key=lambda pair: (-pair[0], _nulls_last_key(pair[1])))
        for rank, (score, vec_id) in enumerate(scored[:k], 1):
            yield {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}
