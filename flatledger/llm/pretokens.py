"""Pre-tokenization and cached encoding of distinct pre-tokens, shared by byte-level encoders.

Pre-tokenization is vectorized over a batch using character classes, and is equivalent to the
standard byte-level regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Collection
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa

from flatledger.llm import arrays
from flatledger.llm.memo import PretokenCache
from flatledger.llm.words import SPACE, character_classes, is_continuation

# Number of cache slots per Python worker: 48 MB with 16-bit token ids.
MEMO_SLOTS = 2**20

# Contraction suffixes that the regex splits off, including the apostrophe.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SUBSTITUTE_CODE_POINTS = count(256)
# Vocabulary files map visible bytes to themselves and the rest to code points from U+0100 onward.
BYTE_ALPHABET = "".join(
    chr(
        byte
        if chr(byte).isprintable() and byte != 32
        else next(_SUBSTITUTE_CODE_POINTS)
    )
    for byte in range(256)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_pretoken_boundaries(
    data: np.ndarray, offsets: np.ndarray, whole: Collection[bytes]
) -> np.ndarray:
    """Return pre-token start offsets plus the final end offset, never splitting ``whole`` strings."""
    special_starts, special_stops = _find_occurrences(data, offsets, whole)
    is_hard_boundary = np.zeros(len(data) + 3, bool)
    is_hard_boundary[np.concatenate((offsets, special_starts, special_stops))] = True
    classes = character_classes(data)
    is_boundary = is_hard_boundary.copy()
    is_boundary[1 : len(data)] |= classes[1:] != classes[:-1]

    # Split off the last whitespace before non-whitespace; a plain space prefixes the next pre-token.
    is_space = classes == SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1 : len(data)]
    is_prefix_space = is_last_space & (data[:-1] == ord(" "))
    is_boundary[1 : len(data)] &= ~is_prefix_space
    is_boundary[: len(is_prefix_space)] |= is_prefix_space
    space_starts = np.flatnonzero(is_last_space & ~is_prefix_space)
    while (is_mid_char := is_continuation(data[space_starts])).any():
        space_starts -= is_mid_char
    is_boundary[space_starts] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[: len(data)])
    lookahead = arrays.sliding_uint64(data)[apostrophes]
    for suffix in _CONTRACTIONS:
        starts = apostrophes[
            arrays.keep_low_bytes(lookahead, len(suffix))
            == int.from_bytes(suffix, "little")
        ]
        starts = starts[
            ~is_hard_boundary[starts + 1] & ~is_hard_boundary[starts + len(suffix) - 1]
        ]
        is_boundary[starts + 1], is_boundary[starts + len(suffix)] = False, True

    is_boundary[arrays.expand_ranges(special_starts + 1, special_stops)] = False
    return np.flatnonzero(is_boundary)


def _find_occurrences(
    data: np.ndarray, offsets: np.ndarray, strings: Collection[bytes]
) -> np.ndarray:
    """Return the starts and stops of the leftmost-longest matches of ``strings`` in each text."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
    )
    text_bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist()) if strings else ()
    spans = [
        match.span()
        for bounds in text_bounds
        for match in pattern.finditer(data.data, *bounds)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


class ByteLevelEncoder(ABC):
    """A byte-level BPE tokenizer loaded from JSON. Subclasses implement pre-token encoding.

    Added tokens such as ``<|endoftext|>`` are recognized in the input text, matching the default
    in the tokenizers library. No special tokens are inserted, and nothing is padded or truncated.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        self.added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self.vocabulary_size = (
            max([*spec["model"]["vocab"].values(), *self.added.values()]) + 1
        )
        self._load(spec)

    @abstractmethod
    def _load(self, spec: dict) -> None:
        """Load the state that :meth:`encode_pretoken` needs from the tokenizer spec."""

    @abstractmethod
    def encode_pretoken(self, pretoken: bytes) -> list[int]:
        """Encode one pre-token as token ids."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        data, offsets = arrays.flatten_bytes(texts)
        boundaries = find_pretoken_boundaries(data, offsets, self.added)
        pretokens = arrays.to_string_array(
            data, boundaries, pa.binary()
        ).dictionary_encode()
        ids, list_offsets = arrays.flatten_lists(
            self._memo.ids_of(pretokens.dictionary, self._ids_of)
        )
        # Pack the id lists as binary values so that each is copied in a single operation.
        packed = arrays.to_string_array(
            ids.astype(np.int32), 4 * list_offsets, pa.binary()
        )
        ids, id_offsets = arrays.flatten_bytes(packed.take(pretokens.indices))
        return ids.view(np.int32), id_offsets[np.searchsorted(boundaries, offsets)] // 4

    @cached_property
    def _memo(self) -> PretokenCache:
        return PretokenCache(MEMO_SLOTS, np.min_scalar_type(self.vocabulary_size - 1))

    def _ids_of(self, pretoken: bytes) -> list[int]:
        return (
            [self.added[pretoken]]
            if pretoken in self.added
            else self.encode_pretoken(pretoken)
        )


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, model_options),
        *(token[option] for token in spec["added_tokens"] for option in token_options),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only byte-level BPE with the usual split and no normaliser is supported"
        )
