"""HyperMinHash sketches of shingle sets (Yu and Weber, "MinHash in LogLog space", 2017).

The leading bits of a hash select a bucket. Each bucket's 16-bit register encodes the minimum of
the remaining bits as a leading-zero count and the ten bits after the first set bit. Empty buckets
are densified with a flagged copy of another bucket's register, so that LSH banding also works for
short texts (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).
"""

import math
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, substring, xxhash64

from flatledger.llm import arrays
from flatledger.llm.tasks import batch_udf_column
from flatledger.llm.words import split_on_whitespace

BUCKET_BITS, MANTISSA_BITS, MAX_ZEROS = 8, 10, 30
NUM_BUCKETS = 2**BUCKET_BITS
DENSIFIED_FLAG = 2**15
# Acceptable probability that a pair exactly at the threshold shares too few bands.
FALSE_NEGATIVE_RATE = 1e-8


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their offsets.

    A shingle is ``shingle_words`` ASCII-lowercased words, or all words if the text is shorter.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    padded_offsets = words.offsets + shingle_words * np.arange(len(words.offsets))
    starts = padded_offsets[:-1]
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.expand_ranges(starts, starts + words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    hashes = arrays.window_hashes(padded, shingle_words)[
        arrays.expand_ranges(starts, starts + counts)
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    distinct_indices, _ = arrays.runs(arrays.parent_indices(counts), hashes)
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per sorted hash set. An empty set yields all zeros."""
    row = arrays.parent_indices(np.diff(offsets))
    bucket = hashes >> (64 - BUCKET_BITS)
    min_indices, _ = arrays.runs(row, bucket)
    fraction, exponent = np.frexp(
        (hashes[min_indices] << BUCKET_BITS >> 11 | 1) / 2.0**53
    )
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    leading_zeros = np.minimum(-exponent, MAX_ZEROS)
    sparse = np.zeros((len(offsets) - 1, NUM_BUCKETS), np.uint16)
    sparse[row[min_indices], bucket[min_indices]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa

    registers = sparse.copy()
    row, bucket = np.nonzero((sparse == 0) & sparse.any(axis=1, keepdims=True))
    for probe_buckets in _densification_order():
        probed = sparse[row, probe_buckets[bucket]]
        registers[row, bucket] = probed | DENSIFIED_FLAG
        row = row[probed == 0]
        bucket = bucket[probed == 0]
        if not len(row):
            break
    return registers


@cache
def _densification_order() -> np.ndarray:
    """Return a matrix whose columns hold each bucket's probe sequence for densification."""
    sort_keys = arrays.mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64))
    return np.argsort(sort_keys.reshape(NUM_BUCKETS, NUM_BUCKETS), axis=0)


def estimate_jaccard(
    query: np.ndarray,
    candidates: np.ndarray,
    query_size: int,
    candidate_sizes: np.ndarray,
):
    """Estimate the Jaccard similarity of a set to each candidate from registers and set sizes.

    Registers also collide when different minima round to the same value. For disjoint sets of sizes
    a and b, the collision rate is ab / (a + b)^2 / ln 4 divided by the number of mantissa values.
    The estimate corrects for this.
    """
    n_filled = np.count_nonzero((query & candidates) < DENSIFIED_FLAG, axis=1)
    n_matches = np.count_nonzero(
        (query == candidates) & (query < DENSIFIED_FLAG), axis=1
    )
    collision_rate = (
        query_size
        * candidate_sizes
        / (query_size + candidate_sizes) ** 2
        / math.log(4)
        / 2**MANTISSA_BITS
    )
    return (n_matches / n_filled - collision_rate) / (1 - collision_rate)


def estimate_lower_bound(similarity: float) -> float:
    """Return a lower bound for estimates of ``similarity``, six standard errors below it."""
    return (
        similarity
        - 6 * math.sqrt(similarity * (1 - similarity) / NUM_BUCKETS)
        - 1 / NUM_BUCKETS
    )


def sketch(text: Column, shingle_words: int) -> Column:
    """Return a struct of ``n_shingles``, a 128-bit shingle set ``digest`` and ``registers``."""
    sketch_fn = partial(_sketch_batch, shingle_words=shingle_words)
    return batch_udf_column(
        sketch_fn, "n_shingles long, digest binary, registers binary", text=text
    )


def _sketch_batch(batch: pa.RecordBatch, shingle_words: int) -> pa.StructArray:
    hashes, offsets = build_shingle_sets(batch["text"], shingle_words)
    digest = np.column_stack(
        [arrays.segment_sums(part, offsets) for part in (hashes, arrays.mix64(hashes))]
    )
    return arrays.to_struct_array(
        n_shingles=np.diff(offsets),
        digest=_rows_to_binary(digest),
        registers=_rows_to_binary(compute_registers(hashes, offsets)),
    )


def _rows_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return arrays.to_string_array(matrix.view(np.uint8), offsets, pa.binary())


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``count`` bands of ``width`` registers, at least ``shared`` bands matching."""

    width: int
    count: int
    shared: int = 1

    @classmethod
    def for_threshold(cls, threshold: float) -> "Banding":
        """Choose the widest bands for which a pair at the threshold still shares several."""
        for width in range(8, 0, -1):
            count, p_match = NUM_BUCKETS // width, threshold**width
            pmf = (
                math.comb(count, k) * p_match**k * (1 - p_match) ** (count - k)
                for k in range(count)
            )
            min_shared = sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))
            if min_shared > 4:
                break
        return cls(width, count, max(min_shared, 1))

    def explode(self, sketches: DataFrame, key: str) -> DataFrame:
        """Explode ``registers`` into one row per band, with the ``key`` and the ``band`` hash."""
        band_index = col("number")
        band_bytes = 2 * self.width
        exploded = sketches.withColumn(
            "number", expr(f"explode(sequence(0, {self.count - 1}))")
        )
        band_hash = xxhash64(
            band_index, substring("registers", band_index * band_bytes + 1, band_bytes)
        )
        return exploded.select(key, band_hash.alias("band"))
