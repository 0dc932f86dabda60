"""A fixed-size cache from pre-tokens to token ids, with batched lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from flatledger.llm import arrays

# Maximum bytes and token ids per slot. Longer entries are rare and are re-encoded each time.
_SLOT_BYTES, _SLOT_IDS = 22, 12


class PretokenCache:
    """A direct-mapped cache: each pre-token hashes to one slot and overwrites it on a miss."""

    def __init__(self, n_slots: int, id_dtype: np.dtype):
        key_fields = [("text", f"S{_SLOT_BYTES}"), ("length", "u1")]
        self._table = np.zeros(
            n_slots, [*key_fields, ("count", "u1"), ("ids", id_dtype, _SLOT_IDS)]
        )
        self._lists = pa.list_(pa.from_numpy_dtype(id_dtype))

    def ids_of(
        self, pretokens: pa.Array, encode: Callable[[bytes], list[int]]
    ) -> pa.ListArray:
        """Return the token ids of each pre-token, calling ``encode`` on cache misses."""
        data, offsets = arrays.flatten_bytes(pretokens)
        texts = pretokens.to_numpy(zero_copy_only=False)
        lengths = np.diff(offsets)
        slots = arrays.hash_slices(data, offsets[:-1], offsets[1:]) % len(self._table)
        cached = self._table.take(slots.view(np.int64))
        keys = texts.astype(f"S{_SLOT_BYTES}")
        is_hit = (cached["text"] == keys) & (cached["length"] == lengths)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        counts = cached["count"][hits]
        hit_ids = arrays.to_list_array(
            cached["ids"][hits][_occupancy_mask(counts)],
            arrays.lengths_to_offsets(counts),
        )
        miss_ids = pa.array(list(map(encode, texts[misses])), self._lists)

        counts = miss_ids.value_lengths().to_numpy()
        cacheable = (lengths[misses] <= _SLOT_BYTES) & (counts <= _SLOT_IDS)
        entries = np.zeros(np.count_nonzero(cacheable), self._table.dtype)
        entries["text"], entries["length"] = (
            keys[misses[cacheable]],
            lengths[misses[cacheable]],
        )
        entries["count"] = counts[cacheable]
        entries["ids"][_occupancy_mask(counts[cacheable])] = miss_ids.filter(
            cacheable
        ).flatten()
        self._table.put(slots[misses[cacheable]].view(np.int64), entries)
        return pa.concat_arrays([hit_ids, miss_ids]).take(
            np.argsort(np.concatenate((hits, misses)))
        )


def _occupancy_mask(counts: np.ndarray) -> np.ndarray:
    return np.arange(_SLOT_IDS) < counts[:, None]
