"""Elias-Fano encoding of sorted integers, with constant-time random access (Vigna, 2013, "Quasi-succinct indices").

For n values up to u, the log2(u / n) low bits of each value are stored in a packed array. The high bits of value i,
plus i, give the position of a set bit in a bit vector of fewer than 3n bits. Reading value i is a *select* query for
the i-th set bit, which scans from a nearby sampled position. The total is about 2 + log2(u / n) bits per value, within
one bit of the information-theoretic minimum.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

SAMPLE_INTERVAL = 256
# Header fields: value count, number of low bits, and length of the high-bit vector in bytes.
_HEADER_FORMAT = "<IBI"


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")[
        start % 8 :
    ][: stop - start]


@dataclass(frozen=True)
class EliasFano:
    count: int
    n_low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode up to a billion unsigned 64-bit values sorted in ascending order. Duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must be in ascending order")
        count = len(values)
        n_low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        all_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(count, 8),
            axis=1,
            bitorder="little",
        )
        set_bit_positions = (values >> np.uint64(n_low_bits)).astype(
            np.int64
        ) + np.arange(count)
        highs = np.zeros(set_bit_positions.max(initial=-1) + 1, np.uint8)
        highs[set_bit_positions] = 1
        lows, highs = (
            np.packbits(bits, bitorder="little")
            for bits in (all_bits[:, :n_low_bits], highs)
        )
        return cls(
            count,
            n_low_bits,
            lows,
            highs,
            set_bit_positions[::SAMPLE_INTERVAL].astype("<u4"),
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of the set bits ranked [start, stop), scanning only between the enclosing samples."""
        start_sample = start // SAMPLE_INTERVAL
        stop_sample = (stop - 1) // SAMPLE_INTERVAL + 1
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        return (
            start_bit
            + np.flatnonzero(_unpack_bits(self.highs, start_bit, stop_bit))[
                start % SAMPLE_INTERVAL :
            ][: stop - start]
        )

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values at indices [start, stop)."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start}:{stop} is not within {self.count} values")
        if start == stop:
            return np.empty(0, np.uint64)
        width = self.n_low_bits
        highs = (self.select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        lows = _unpack_bits(self.lows, start * width, stop * width).reshape(
            stop - start, width
        )
        return highs << np.uint64(width) | lows @ (
            np.uint64(1) << np.arange(width, dtype=np.uint64)
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.n_low_bits, len(self.highs)
        )
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize the output of `to_bytes` from `stream`, without consuming any trailing bytes."""
        count, n_low_bits, n_high_bytes = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        lows = np.frombuffer(stream.read((count * n_low_bits + 7) // 8), np.uint8)
        highs = np.frombuffer(stream.read(n_high_bytes), np.uint8)
        n_samples = (count + SAMPLE_INTERVAL - 1) // SAMPLE_INTERVAL
        return cls(
            count,
            n_low_bits,
            lows,
            highs,
            np.frombuffer(stream.read(4 * n_samples), "<u4"),
        )
