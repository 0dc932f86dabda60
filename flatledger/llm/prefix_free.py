"""Suffix array construction for repetitive texts using prefix-free parsing.

A rolling hash selects *triggers*, and a *phrase* runs from one trigger to the end of the next. The
distinct phrases form the *dictionary*, and the texts encoded as phrases form the *parse*. No phrase
suffix longer than a trigger is a proper prefix of another, so the dictionary's suffix array orders
the text suffixes, and the parse's suffix array breaks ties between equal phrase suffixes. The bytes
of a repeated passage are therefore sorted only once (Boucher et al., "Prefix-free parsing for
building big BWTs", 2019).
"""

import numpy as np
import pyarrow.compute as pc

from flatledger.llm import arrays

TRIGGER_BYTES = 6
MEAN_PHRASE_BYTES = 16
# An odd multiplier for the Karp-Rabin hash modulo 2^32.
_HASH_BASE = np.uint32(2654435761)


def build_suffix_array(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Return positions with at least ``depth`` bytes left in their text, sorted by those bytes."""
    starts, stops, is_last = split_phrases(data, offsets)
    parse = arrays.gather_slices(data, starts, stops).dictionary_encode()
    dictionary, dict_offsets = arrays.flatten_bytes(parse.dictionary)
    entry_starts = dict_offsets[parse.indices.to_numpy()]

    positions = arrays.expand_ranges(
        offsets[:-1], np.maximum(offsets[1:] - depth + 1, offsets[:-1])
    )
    phrase_indices = arrays.parent_indices(np.diff(starts, append=len(data)))[positions]
    dict_positions = (entry_starts - starts)[phrase_indices] + positions

    ranks = _dictionary_ranks(
        dictionary, dict_offsets, np.concatenate((entry_starts, dict_positions)), depth
    )
    next_ranks = _next_suffix_ranks(ranks[entry_starts], is_last)
    return positions[
        np.argsort(ranks[dict_positions] << 32 | next_ranks[phrase_indices])
    ]


def split_phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the start and stop of each phrase, and whether it is the last in its text."""
    hashes = np.zeros(max(len(data) - TRIGGER_BYTES + 1, 0), np.uint32)
    for shift in range(TRIGGER_BYTES):
        hashes += data[shift : shift + len(hashes)]
        hashes *= _HASH_BASE
    triggers = np.flatnonzero(hashes < 2**32 // MEAN_PHRASE_BYTES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[triggers] = triggers + TRIGGER_BYTES <= _slice_ends(offsets, triggers)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    next_starts = boundaries[1:]
    is_last = next_starts == _slice_ends(offsets, starts)
    return starts, np.where(is_last, next_starts, next_starts + TRIGGER_BYTES), is_last


def _slice_ends(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the end offset of the slice containing each position. Positions must be ascending."""
    return np.repeat(offsets[1:], np.diff(np.searchsorted(positions, offsets)))


def _dictionary_ranks(
    dictionary: np.ndarray, dict_offsets: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the dictionary's inverse suffix array at ``positions``, as 1-based dense ranks."""
    ranks = np.zeros(len(dictionary), np.int64)
    ranks[positions] = 1
    starts = np.flatnonzero(ranks)
    suffixes = arrays.gather_slices(
        dictionary,
        starts,
        np.minimum(_slice_ends(dict_offsets, starts), starts + depth),
    )
    ranks[starts] = pc.rank(suffixes, tiebreaker="dense").to_numpy()
    return ranks


def _next_suffix_ranks(parse: np.ndarray, is_last: np.ndarray) -> np.ndarray:
    """Rank the parse suffix after each phrase by prefix doubling. The end of a text has rank 0."""
    end = len(parse)
    next_indices = np.where(is_last, end, np.arange(1, end + 1))
    ranks = np.append(parse, 0)
    jumps = np.append(next_indices, end)
    while (jumps < end).any():
        ranks = arrays.dense_ranks(ranks << 32 | ranks[jumps])
        jumps = jumps[jumps]
    return ranks[next_indices]
