"""Elias-Fano coding of a non-decreasing sequence, with sampled select.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each (Vigna, "Quasi-Succinct Indices",
WSDM 2013). A value's low bits are stored verbatim. Its high bits are stored in unary: value
``i`` sets bit ``high + i`` of a bit vector, so finding the ``i``-th set bit recovers them.

Binary layout (little-endian): a header (count, low-bit width, first value), the 32-bit position of
every 256th set bit, the low bits, and the bit vector.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER_FORMAT = "<IBq"
_SAMPLE_INTERVAL = 256


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than 2**30 signed 64-bit ``values``."""
    values = np.asarray(values, np.int64)
    count = len(values)
    if count >= 2**30 or np.any(values[1:] < values[:-1]):
        raise ValueError("expected fewer than 2**30 values that never decrease")
    if not count:
        return struct.pack(_HEADER_FORMAT, 0, 0, 0)
    offsets = (values - values[0]).view(np.uint64)
    low_width = max((int(offsets[-1]) // count).bit_length() - 1, 0)
    low_bits = _unpack_bits(offsets.view(np.uint8)).reshape(count, 64)[:, :low_width]
    set_positions = (offsets >> low_width).view(np.int64) + np.arange(count)
    high_bits = np.zeros(set_positions[-1] + 1, bool)
    high_bits[set_positions] = True
    samples = set_positions[::_SAMPLE_INTERVAL].astype("<u4")
    parts = samples, _bytes(low_bits), _bytes(high_bits)
    return struct.pack(_HEADER_FORMAT, count, low_width, values[0]) + b"".join(
        p.tobytes() for p in parts
    )


class EliasFano:
    """An encoded sequence with random access. Indexing decodes only the requested value."""

    def __init__(self, encoded: bytes):
        self._count, self._width, self._first = struct.unpack_from(
            _HEADER_FORMAT, encoded
        )
        body = np.frombuffer(encoded, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
        low_offset = 4 * -(-self._count // _SAMPLE_INTERVAL)
        high_offset = low_offset + -(-self._count * self._width // 8)
        self._samples = body[:low_offset].view("<u4")
        self._low = body[low_offset:high_offset]
        self._high = body[high_offset:]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        byte_offset, bit_offset = divmod(index * self._width, 8)
        low_bits = (
            int.from_bytes(self._low[byte_offset : byte_offset + 9].tobytes(), "little")
            >> bit_offset
        )
        high_bits = self._select(index) - index
        return self._first + (high_bits << self._width) + low_bits % (1 << self._width)

    def decode(self) -> np.ndarray:
        """Decode the entire sequence."""
        bits = np.zeros((self._count, 64), np.uint8)
        low_bits = _unpack_bits(self._low)[: self._count * self._width]
        bits[:, : self._width] = low_bits.reshape(self._count, self._width)
        set_positions = np.flatnonzero(_unpack_bits(self._high))
        high_bits = (set_positions - np.arange(self._count)).view(
            np.uint64
        ) << self._width
        return (high_bits | _bytes(bits).view("<u8")).view(np.int64) + self._first

    def _select(self, index: int) -> int:
        """Return the position of the ``index``-th set bit, scanning between the nearest samples."""
        sample_index, local_rank = divmod(index, _SAMPLE_INTERVAL)
        start, *next_sample = self._samples[sample_index : sample_index + 2].tolist()
        end = next_sample[0] // 8 + 1 if next_sample else None
        bits = _unpack_bits(self._high[start // 8 : end])[start % 8 :]
        return start + int(np.flatnonzero(bits)[local_rank])


def _unpack_bits(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, bitorder="little")


def _bytes(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")
