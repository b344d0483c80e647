"""Elias-Fano encoding of a non-decreasing sequence, with constant-time random access.

For n values up to u, the lowest ``log2(u / n)`` bits of each are stored in a bit-packed array. The high bits are
unary-encoded: value i sets bit ``high + i`` of a bit vector. This takes under ``3 + log2(u / n)`` bits per
value. The position of every 256th set bit is sampled, so a select query scans only a short range.
"""

import struct

import numpy as np

# Header fields: value count, bit vector size in bytes, and low bits per value.
_HEADER = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SAMPLE_STEP = 256


def encode(values: np.ndarray) -> bytes:
    """Encode up to a billion non-decreasing unsigned 64-bit values."""
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("Elias-Fano coding needs values that never decrease")
    count = len(values)
    low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    lows = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :low_bits]
    positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    highs = np.packbits(np.bincount(positions), bitorder="little").tobytes()
    samples = positions[::_SAMPLE_STEP].astype("<u4").tobytes()
    header = struct.pack(_HEADER, count, len(highs), low_bits)
    return header + samples + highs + np.packbits(lows, bitorder="little").tobytes()


class EliasFano:
    """A zero-copy reader for an Elias-Fano encoded sequence."""

    def __init__(self, encoded: bytes):
        self._count, high_bytes, self._low_bits = struct.unpack_from(_HEADER, encoded)
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // _SAMPLE_STEP), _HEADER_BYTES
        )
        highs_start = _HEADER_BYTES + self._samples.nbytes
        self._highs = np.frombuffer(encoded, np.uint8, high_bytes, highs_start)
        self._lows = memoryview(encoded)[highs_start + high_bytes :]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        byte, bit = divmod(index * self._low_bits, 8)
        low = int.from_bytes(self._lows[byte : byte + 9], "little") >> bit & (
            (1 << self._low_bits) - 1
        )
        return (self._select(index) - index) << self._low_bits | low

    def _select(self, index: int) -> int:
        """Return the position of the set bit with zero-based rank ``index``."""
        sample, remainder = divmod(index, _SAMPLE_STEP)
        start_bit = int(self._samples[sample])
        last_byte = (
            int(self._samples[sample + 1]) // 8
            if sample + 1 < len(self._samples)
            else len(self._highs)
        )
        bits = np.unpackbits(
            self._highs[start_bit // 8 : last_byte + 1], bitorder="little"
        )[start_bit % 8 :]
        return start_bit + int(bits.view(bool).nonzero()[0][remainder])
