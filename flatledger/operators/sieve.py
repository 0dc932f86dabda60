"""Pre-filter stored sales to those a load may affect, without shuffling them.

The load's keys are stored in a size-bounded Bloom filter, which is broadcast. It has no false
negatives but some false positives, so an exact join must follow. A load that saturates the filter
only increases the number of sales passed to that join.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
)

from flatledger.operators.layout import key_hash
from flatledger.sources.scratch import materialize

# Each key sets a few bits of one 64-bit word. The words (32 MB at most) are broadcast in blocks.
BITS_SET_PER_KEY = 3
KEYS_PER_WORD = 8
WORDS_PER_BLOCK = 64
MAX_BLOCKS = 2**16


def _locate_key_bits(
    hashed_key: Column, num_blocks: int
) -> tuple[Column, Column, Column]:
    """Return the block index, word index within the block, and bit mask for a hashed key."""
    offsets = (
        shiftright(hashed_key, 6 * n).bitwiseAND(63) for n in range(BITS_SET_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
        for offset in offsets
    )
    word_index = pmod(
        shiftright(hashed_key, 6 * BITS_SET_PER_KEY), WORDS_PER_BLOCK
    ).cast("int")
    return (
        pmod(shiftright(hashed_key, 32), num_blocks),
        word_index,
        reduce(Column.bitwiseOR, masks),
    )


@dataclass(frozen=True)
class KeySieve:
    """Bloom filter over ``keys`` keys. ``filled`` holds the ``words`` per non-empty ``block``."""

    keys: int
    blocks: int
    filled: DataFrame

    @classmethod
    def of(cls, sales: DataFrame, count: int) -> "KeySieve":
        """Build a Bloom filter from ``sales``, sized for about ``count`` distinct keys."""
        num_blocks = min(MAX_BLOCKS, count // (KEYS_PER_WORD * WORDS_PER_BLOCK) + 1)
        block_index, word_index, mask = _locate_key_bits(col("hashed"), num_blocks)
        word_array = transform(
            sequence(lit(0), lit(WORDS_PER_BLOCK - 1)),
            lambda index: try_element_at("words", index),
        )
        filled_blocks = (
            sales.select(key_hash().alias("hashed"))
            .withColumn("block", block_index)
            .repartition("block")
            .groupBy("block", word_index.alias("word"))
            .agg(bit_or(mask).alias("bits"))
            .groupBy("block")
            .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("words"))
            .select("block", word_array.alias("words"))
        )
        return cls(count, num_blocks, materialize(filled_blocks, "sieve"))

    @property
    def stray_share(self) -> float:
        """The estimated false positive rate."""
        num_bits = self.blocks * WORDS_PER_BLOCK * 64
        return (
            1 - math.exp(-BITS_SET_PER_KEY * self.keys / num_bits)
        ) ** BITS_SET_PER_KEY

    def split(self, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``sales`` into possible matches and definite non-matches."""
        block_index, word_index, mask = _locate_key_bits(key_hash(), self.blocks)
        joined = sales.join(broadcast(self.filled), block_index == col("block"), "left")
        may_match = get("words", word_index).bitwiseAND(mask).eqNullSafe(mask)
        return tuple(
            joined.where(condition).select(sales.columns)
            for condition in (may_match, ~may_match)
        )
