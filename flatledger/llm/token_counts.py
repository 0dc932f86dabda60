"""Count the tokens in each text under a unigram model, without materializing the tokens.

Each text is split into pre-tokens at boundaries that no vocabulary piece can span, so its best
segmentation is the concatenation of theirs. The distinct pre-tokens are inserted into a trie. The
Viterbi score of a prefix does not depend on what follows, so it is computed once per node and
reused by all pre-tokens with that prefix. A pre-token's terminal node stores its token count.
"""

import math
from array import array
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, nullif, replace
from sentencepiece import SentencePieceProcessor

from flatledger.llm import arrays
from flatledger.llm.documents import valid_utf8_text, with_result_columns
from flatledger.llm.tasks import batch_udf_column, chunk_ranges

# A worker resets its cached trie once it reaches this many nodes (about 130 MB).
MAX_NODES = 1_000_000
# Longer prefixes are rarely shared, so their nodes are not indexed, which saves memory.
_SHARED_BYTES = 256
# Larger than the default chunk size, since each distinct pre-token per chunk costs a trie traversal.
_CHUNK_BYTES = 2**22
# SentencePiece's space marker, and its unknown-character penalty relative to the lowest piece score.
_SPACE, _UNKNOWN_PENALTY = "▁", 10
# Scores are fixed-point multiples of this unit, so ties do not depend on summation order.
_SCORE_UNIT = 2**-20


class UnigramModel:
    """A vocabulary of pieces with log-probabilities. Unknown characters cost one token per byte."""

    def __init__(self, pieces: Mapping[str, float]):
        self.scores = {
            text.encode(): round(score / _SCORE_UNIT) for text, score in pieces.items()
        }
        self.unknown = min(self.scores.values(), default=0) - round(
            _UNKNOWN_PENALTY / _SCORE_UNIT
        )
        self.prefixes = {
            piece[:stop] for piece in self.scores for stop in range(1, len(piece) + 1)
        }
        self.spannable = np.zeros(2**16, bool)
        self.spannable[
            [text[-2] << 8 | text[-1] for text in self.prefixes if len(text) > 1]
        ] = True
        self._trie = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load the vocabulary from a SentencePiece model file, excluding special pieces.

        BPE models store ranks instead of probabilities, so their scores are derived from Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in piece_ids]
        if all(score.is_integer() for score in scores):
            ranks = range(1, len(piece_ids) + 1)
            harmonic_sum = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * harmonic_sum) for rank in ranks]
        texts = (
            model.id_to_piece(piece_id).replace(_SPACE, " ") for piece_id in piece_ids
        )
        return cls(dict(zip(texts, scores)))

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and log-probability of each text's best segmentation."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.spannable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = arrays.to_string_array(
            data, boundaries, pa.binary()
        ).dictionary_encode()
        counts, scores = self._best_splits(pretokens.dictionary).take(
            pretokens.indices, axis=1
        )
        starts = np.searchsorted(boundaries, offsets)
        return (
            arrays.segment_sums(counts, starts),
            arrays.segment_sums(scores, starts) * _SCORE_UNIT,
        )

    def _best_splits(self, pretokens: pa.Array) -> np.ndarray:
        """Return each pre-token's token count and score, working in chunks to bound the trie size."""
        results = [np.empty((2, 0), np.int64)]
        for start, count in chunk_ranges(
            pc.binary_length(pretokens).to_numpy(), math.ceil(MAX_NODES / 8)
        ):
            trie = self._trie or PrefixTrie(self)
            chunk = pretokens.slice(start, count).to_numpy(zero_copy_only=False)
            terminals = np.fromiter(map(trie.insert, chunk), np.int64)
            results.append(
                [np.asarray(values)[terminals] for values in (trie.tokens, trie.scores)]
            )
            self._trie = trie if len(trie) < MAX_NODES else None
        return np.hstack(results)


class PrefixTrie:
    """A byte trie storing the score and token count of each prefix's best segmentation.

    Each node also stores its *tail*: its longest suffix that is a prefix of a vocabulary piece. The
    tail and the next byte determine which pieces end at a child, so that transition is memoized.
    """

    def __init__(self, model: UnigramModel):
        self._model = model
        self._children: dict[int, int] = {}
        self._tails = [b""]
        self._steps: dict[tuple[bytes, int], tuple[bytes, list[tuple[int, int]]]] = {}
        self.scores = array("q", [0])
        self.tokens = array("q", [0])

    def __len__(self) -> int:
        return len(self._tails)

    def insert(self, pretoken: bytes) -> int:
        """Insert a pre-token and return its terminal node. Only new nodes are scored."""
        children, node, path = self._children, 0, [0]
        for byte in pretoken:
            node = children.get(node << 8 | byte) or self._grow(path, byte)
            path.append(node)
        return node

    def _grow(self, path: list[int], byte: int) -> int:
        """Add and score a child of the last node in ``path``, breaking ties by fewest tokens."""
        scores = self.scores
        tokens = self.tokens
        key = (self._tails[path[-1]], byte)
        tail, matches = self._steps.get(key) or self._steps.setdefault(
            key, self._step(*key)
        )
        best_score, best_count = -math.inf, 0
        for length, score in matches:
            prev_node = path[-length]
            score += scores[prev_node]
            if (
                score > best_score
                or score == best_score
                and tokens[prev_node] < best_count
            ):
                best_score, best_count = score, tokens[prev_node]
        node = len(scores)
        if len(path) <= _SHARED_BYTES:
            self._children[path[-1] << 8 | byte] = node
        scores.append(best_score)
        tokens.append(best_count + 1)
        self._tails.append(tail)
        return node

    def _step(self, tail: bytes, byte: int) -> tuple[bytes, list[tuple[int, int]]]:
        """Return the next tail and the length and score of each token that can end at ``byte``."""
        model, text = self._model, tail + bytes([byte])
        suffixes = [text[i:] for i in range(len(text)) if text[i:] in model.prefixes]
        matches = {1: 0 if byte & 0xC0 == 0x80 else model.unknown}
        matches |= {
            len(piece): model.scores[piece]
            for piece in suffixes
            if piece in model.scores
        }
        return suffixes[0] if suffixes else b"", list(matches.items())


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_tokens`` and ``log_probability`` columns for each text's most likely segmentation.

    As in SentencePiece, a space is prepended to the text and U+2581 is treated as a space. Ties are
    broken by fewest tokens. Both columns are 0 for empty or null text.
    """
    text = replace(valid_utf8_text(), lit(_SPACE), lit(" "))
    prefixed_text = concat(lit(" "), nullif(text, lit("")))
    count_fn = partial(
        _count_batch_tokens, model=docs.sparkSession.sparkContext.broadcast(model)
    )
    schema = "n_tokens long, log_probability double"
    return with_result_columns(
        docs, batch_udf_column(count_fn, schema, _CHUNK_BYTES, text=prefixed_text)
    )


def _count_batch_tokens(batch: pa.RecordBatch, model) -> pa.StructArray:
    token_counts, log_probability = model.value.count(batch["text"])
    return arrays.to_struct_array(
        n_tokens=token_counts, log_probability=log_probability
    )
