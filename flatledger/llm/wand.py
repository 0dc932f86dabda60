"""Block-max WAND over an inverted index, vectorized across a batch of queries.

Each query keeps a cursor into the posting list of each of its terms. With the cursors sorted by
current entry, the cumulative term upper bounds determine the *pivot*: the first entry that could
reach the threshold. The block maxima at the pivot then decide whether to score it or skip a range
of entries (Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011).
"""

from dataclasses import dataclass

import numpy as np

from flatledger.llm import arrays

BLOCK_POSTINGS = 16
# Sentinel entry with zero impact that terminates every posting list.
_END_OF_POSTINGS = 2**32 - 1


@dataclass(frozen=True)
class InvertedIndex:
    """Postings stored as sorted ``term_id << 32 | entry_id`` keys with integer impact scores."""

    terms: np.ndarray
    term_starts: np.ndarray
    term_maxima: np.ndarray
    keys: np.ndarray
    impacts: np.ndarray
    block_last_keys: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(
        cls,
        hashes: np.ndarray,
        entry_ids: np.ndarray,
        impacts: np.ndarray,
        block_size=BLOCK_POSTINGS,
    ) -> "InvertedIndex":
        """Build an index from parallel arrays of term hashes, entry ids and impact scores."""
        terms, term_ids = np.unique(hashes, return_inverse=True)
        keys = np.concatenate(
            (term_ids << 32 | entry_ids, np.arange(len(terms)) << 32 | _END_OF_POSTINGS)
        )
        order = np.argsort(keys)
        keys, impacts = (
            keys[order],
            np.append(impacts, np.zeros(len(terms), np.int64))[order],
        )
        term_starts, counts = arrays.runs(keys >> 32)
        block_starts, sizes = arrays.runs(
            keys >> 32, arrays.expand_ranges(0, counts) // block_size
        )
        term_maxima, block_maxima = (
            np.maximum.reduceat(impacts, idx) for idx in (term_starts, block_starts)
        )
        last_keys = keys[block_starts + sizes - 1]
        return cls(
            terms, term_starts, term_maxima, keys, impacts, last_keys, block_maxima
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, entry ids and scores of all matches scoring at least ``threshold``.

        Queries are given as parallel arrays of query ids and term ids. Duplicate pairs count once.
        """
        pairs = np.sort(query_ids << 32 | term_ids)
        query_ids, term_ids = np.divmod(pairs[arrays.runs(pairs)[0]], 2**32)
        cursors = self.keys[self.term_starts[term_ids]]
        results = [(np.empty(0, np.int64),) * 3]
        while len(cursors):
            query_ids, cursors, pivots = self._pivots(query_ids, cursors, threshold)
            starts, counts = arrays.runs(query_ids)
            entry_ids = cursors & _END_OF_POSTINGS
            term_bits = cursors & ~_END_OF_POSTINGS
            up_to_pivot = entry_ids <= pivots
            blocks = np.searchsorted(self.block_last_keys, term_bits | pivots)
            upper_bounds = np.add.reduceat(
                self.block_maxima[blocks] * up_to_pivot, starts
            )

            candidates = np.flatnonzero(
                up_to_pivot & np.repeat(upper_bounds >= threshold, counts)
            )
            pivot_keys = term_bits[candidates] | pivots[candidates]
            idx = np.searchsorted(self.keys, pivot_keys)
            impacts = np.zeros(len(cursors), np.int64)
            impacts[candidates] = self.impacts[idx] * (self.keys[idx] == pivot_keys)
            scores = np.add.reduceat(impacts, starts)
            hits = scores >= threshold
            results.append(
                (query_ids[starts[hits]], pivots[starts[hits]], scores[hits])
            )

            boundaries = np.where(
                up_to_pivot,
                (self.block_last_keys[blocks] & _END_OF_POSTINGS) + 1,
                entry_ids,
            )
            skip_to = np.minimum(
                np.minimum.reduceat(boundaries, starts), _END_OF_POSTINGS
            )
            targets = np.repeat(
                np.where(upper_bounds >= threshold, pivots[starts] + 1, skip_to), counts
            )
            cursors[up_to_pivot] = self.keys[
                np.searchsorted(self.keys, (term_bits | targets)[up_to_pivot])
            ]
        return tuple(map(np.concatenate, zip(*results)))

    def _pivots(self, query_ids: np.ndarray, cursors: np.ndarray, threshold: int):
        """Sort the cursors and find pivots, dropping exhausted cursors and queries with no pivot."""
        order = np.argsort(query_ids << 32 | cursors & _END_OF_POSTINGS)
        query_ids = query_ids[order]
        cursors = cursors[order]
        starts, counts = arrays.runs(query_ids)
        prefix_sums = arrays.lengths_to_offsets(self.term_maxima[cursors >> 32])
        entry_ids = cursors & _END_OF_POSTINGS
        can_match = (
            prefix_sums[1:] - np.repeat(prefix_sums[starts], counts) >= threshold
        )
        pivots = np.repeat(
            np.minimum.reduceat(
                np.where(can_match, entry_ids, _END_OF_POSTINGS), starts
            ),
            counts,
        )
        active = np.flatnonzero(
            (pivots < _END_OF_POSTINGS) & (entry_ids < _END_OF_POSTINGS)
        )
        return query_ids[active], cursors[active], pivots[active]
