"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatledger.llm.arrays import to_string_array, flatten_bytes, hash_slices

LETTER, NUMBER, SPACE, OTHER = range(4)

_BYTES = [bytes([byte]) for byte in range(256)]
_NON_SPACE_TABLE = bytes(not byte.isspace() for byte in _BYTES)
_ASCII_CLASSES = bytes(
    (
        LETTER
        if byte.isalpha()
        else NUMBER if byte.isdigit() else SPACE if byte.isspace() else OTHER
    )
    for byte in _BYTES
)


@dataclass(frozen=True)
class Words:
    """Words as slices of ``data``. Text ``i`` has the word indices ``offsets[i]:offsets[i+1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(cls, mask: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> "Words":
        """Build words from maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_word = np.zeros(len(mask) + 1, bool)
        continues_word[1:-1] = mask[1:] & mask[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(mask & ~continues_word[:-1])
        stops = np.flatnonzero(mask & ~continues_word[1:]) + 1
        return cls(data, starts, stops, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.stops)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a copy of ``data`` with each byte mapped through the lookup ``table``."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def character_classes(data: np.ndarray) -> np.ndarray:
    """Label each byte of valid UTF-8 with its character class: letter, number, space or other."""
    classes = translate(data, _ASCII_CLASSES)
    non_ascii = np.flatnonzero(data >= 0x80)
    offsets = np.append(
        np.flatnonzero(~is_continuation(data[non_ascii])), len(non_ascii)
    )
    characters = to_string_array(data[non_ascii], offsets)
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    classes[non_ascii] = np.repeat(
        np.select(masks, [LETTER, NUMBER, SPACE], OTHER), np.diff(offsets)
    )
    return classes


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing the tokens."""
    data, offsets = flatten_bytes(texts)
    return Words.where(translate(data, _NON_SPACE_TABLE).view(bool), data, offsets)


def extract_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase the texts and extract their alphanumeric tokens."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    return Words.where(character_classes(data) <= NUMBER, data, offsets)
