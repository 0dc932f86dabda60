"""Elias-Fano encoding of sorted integers, with random access.

Each value takes about 2 + log2(max / count) bits. The low bits are bit-packed and the high bits
are unary-coded: the i-th value sets bit ``(value >> low_bits) + i`` of a bit vector, and is
recovered by a *select* query for the i-th set bit. The position of every 256th set bit is sampled,
so a select scans only a few bytes.

The serialised format is little-endian: count and vector size in bytes (32 bits each), number of
low bits (8 bits), the samples (32 bits each), the vector, then the packed low bits.
"""

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_INTERVAL = 256
_HEADER = struct.Struct("<IIB")


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of unsigned 64-bit integers."""

    count: int
    low_bits: int
    samples: np.ndarray
    vector: np.ndarray
    lows: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values, count = values.astype(np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The numbers must not descend")
        low_bits = max(
            (int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0
        )
        bit_positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        vector = np.zeros(bit_positions.max(initial=-1) + 1, bool)
        vector[bit_positions] = True
        lows = _unpack_bits(values.view(np.uint8)).reshape(count, 64)[:, :low_bits]
        packed = (np.packbits(bits, bitorder="little") for bits in (vector, lows))
        return cls(
            count, low_bits, bit_positions[::SAMPLE_INTERVAL].astype("<u4"), *packed
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, len(self.vector), self.low_bits)
        return b"".join([header, self.samples.data, self.vector.data, self.lows.data])

    @classmethod
    def read(cls, stream) -> "EliasFano":
        """Deserialise one sequence from a stream."""
        count, vector_bytes, low_bits = _HEADER.unpack(stream.read(_HEADER.size))
        sizes = (
            -(-count // SAMPLE_INTERVAL) * 4,
            vector_bytes,
            -(-count * low_bits // 8),
        )
        samples, vector, lows = (
            np.frombuffer(stream.read(size), np.uint8, size) for size in sizes
        )
        return cls(count, low_bits, samples.view("<u4"), vector, lows)

    def numbers(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values at indices ``[start, stop)``."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"No positions {start} to {stop} among {self.count}")
        highs = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        start_bit = start * self.low_bits
        stop_bit = stop * self.low_bits
        lows = _unpack_bits(self.lows[start_bit // 8 : stop_bit // 8 + 1])[
            start_bit % 8 :
        ][: stop_bit - start_bit]
        bits = np.zeros((stop - start, 64), np.uint8)
        bits[:, : self.low_bits] = lows.reshape(stop - start, self.low_bits)
        return highs << self.low_bits | np.packbits(bits, bitorder="little").view("<u8")

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Locate the set bits with ranks ``[start, stop)`` by scanning between nearby samples."""
        start_sample = start // SAMPLE_INTERVAL
        stop_sample = -(-stop // SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        stop_byte = (
            int(self.samples[stop_sample]) // 8 + 1
            if stop_sample < len(self.samples)
            else None
        )
        bit_positions = start_bit + np.flatnonzero(
            _unpack_bits(self.vector[start_bit // 8 : stop_byte])[start_bit % 8 :]
        )
        return bit_positions[start % SAMPLE_INTERVAL :][: stop - start]


def _unpack_bits(data: np.ndarray) -> np.ndarray:
    return np.unpackbits(data, bitorder="little")
