"""Encode text to byte-pair encoding (BPE) token ids and decode it back, without a shuffle.

The vocabulary is read once and broadcast, so executors need neither its file nor a tokenizer
library.
"""

from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from flatledger.llm import arrays
from flatledger.llm.documents import valid_utf8_text, with_result_columns
from flatledger.llm.pretokens import BYTE_ALPHABET, ByteLevelEncoder
from flatledger.llm.tasks import batch_udf_column

# Marks both pre-token boundaries and symbols removed by a merge; never part of a merge pair.
_SENTINEL = -1


class BytePairCodec(ByteLevelEncoder):
    """Byte-level BPE encoder and decoder whose output matches the tokenizers library."""

    def _load(self, spec: dict) -> None:
        vocabulary = spec["model"]["vocab"]
        self._byte_ids = [vocabulary[char] for char in BYTE_ALPHABET]
        # Merge ranks indexed by left then right symbol. The extra empty entry is for _SENTINEL.
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(self.vocabulary_size + 1)
        ]
        self._products = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
            self._products.append(vocabulary[left + right])

        char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
        id_to_bytes = {token_id: text for text, token_id in self.added.items()}
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
        token_ids = range(self.vocabulary_size + 1)
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in token_ids], pa.large_binary()
        )

    def encode_pretoken(self, pretoken: bytes) -> list[int]:
        """Encode a pre-token by repeatedly merging the lowest-ranked pair, leftmost first.

        Symbols are stored in a doubly linked list and candidate merges in a heap. A merge makes
        its neighbours' heap entries stale, and these are skipped when popped, so n bytes take
        O(n log n) time. Links are relative offsets, and each heap entry packs rank and position
        into one integer, which limits memory for large pre-tokens to about 70 bytes per input byte.
        """
        ranks = self._ranks
        merged_ids = self._products
        size = len(pretoken)
        symbols = [*map(self._byte_ids.__getitem__, pretoken), _SENTINEL]
        prev_offsets = [1] * len(symbols)
        next_offsets = [1] * len(symbols)
        heap = [
            rank * size + pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), size)
            next_pos = pos + next_offsets[pos]
            if ranks[symbols[pos]].get(symbols[next_pos]) != rank:
                continue
            merged_id = symbols[pos] = merged_ids[rank]
            symbols[next_pos] = _SENTINEL
            left = pos - prev_offsets[pos]
            right = next_pos + next_offsets[next_pos]
            next_offsets[pos] = prev_offsets[right] = right - pos
            if (rank := ranks[symbols[left]].get(merged_id)) is not None:
                heappush(heap, rank * size + left)
            if (rank := ranks[merged_id].get(symbols[right])) is not None:
                heappush(heap, rank * size + pos)
        return [symbol for symbol in symbols if symbol != _SENTINEL]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        clamped_ids = np.minimum(ids.astype(np.uint32), self.vocabulary_size)
        data, byte_offsets = arrays.flatten_bytes(self._spellings.take(clamped_ids))
        raw_texts = arrays.to_string_array(data, byte_offsets[offsets], pa.binary())
        try:
            return raw_texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in raw_texts.to_pylist()]
            )


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, decode: bool = False
) -> DataFrame:
    """Add token ``ids`` and ``n_tokens`` columns. Null or empty text produces no tokens.

    If ``decode`` is set, the same pass also adds ``decoded``, the text decoded from the ids.
    """
    return_type = "ids array<int>, n_tokens long" + ", decoded string" * decode
    batch_fn = partial(
        _encode_batch,
        codec=docs.sparkSession.sparkContext.broadcast(codec),
        decode=decode,
    )
    return with_result_columns(
        docs, batch_udf_column(batch_fn, return_type, text=valid_utf8_text())
    )


def decode_documents(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` into ``text``. Null arrays are treated as empty and null ids are skipped."""
    batch_fn = partial(
        _decode_batch, codec=df.sparkSession.sparkContext.broadcast(codec)
    )
    ids = array_compact(col("ids").try_cast("array<int>"))
    return with_result_columns(df, batch_udf_column(batch_fn, "text string", ids=ids))


def _encode_batch(batch: pa.RecordBatch, codec, decode: bool) -> pa.StructArray:
    ids, offsets = codec.value.encode(batch["text"])
    decoded = {"decoded": codec.value.decode(ids, offsets)} if decode else {}
    id_lists = arrays.to_list_array(ids, offsets)
    return arrays.to_struct_array(ids=id_lists, n_tokens=np.diff(offsets), **decoded)


def _decode_batch(batch: pa.RecordBatch, codec) -> pa.StructArray:
    return arrays.to_struct_array(
        text=codec.value.decode(*arrays.flatten_lists(batch["ids"]))
    )
