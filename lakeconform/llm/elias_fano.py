"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups.

Each value takes about ``2 + log2(universe / count)`` bits. The low bits are bit-packed, and the high bits are
unary-coded: value ``i`` sets bit ``high + i`` of a bit vector. A cumulative popcount per word allows that vector to be
searched in place.
"""

from __future__ import annotations

import numpy as np

_HEADER_WORDS = 3
# Select lookup table: entry ``[byte, k]`` is the position of the k-th set bit in ``byte``.
_BIT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing integers in ``[0, 2^56)``. The output length is a multiple of 8 bytes."""
    count = len(values)
    max_value = int(values[-1]) if len(values) else 0
    low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
    # Leave a trailing zero after the last value so that every bucket is terminated.
    upper = np.zeros(64 * (((max_value >> low_bits) + count + 1) // 64 + 1), bool)
    upper[(values >> low_bits) + np.arange(count)] = True
    words = np.packbits(upper, bitorder="little").view("<u8")
    ones_before = np.pad(
        np.cumsum(np.bitwise_count(words), dtype="<u4"), (1, 1 - len(words) % 2), "edge"
    )
    ones_before[0] = 0
    low = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=low_bits,
        bitorder="little",
    )
    lower = np.packbits(low.ravel(), bitorder="little").tobytes()
    header = np.array([count, low_bits, len(words)], "<u8")
    return b"".join(
        [
            header.tobytes(),
            words.tobytes(),
            ones_before.tobytes(),
            lower,
            bytes(16 - len(lower) % 8),
        ]
    )


class EliasFano:
    """A view over an Elias-Fano encoded buffer that decodes values on demand."""

    def __init__(self, buffer: np.ndarray) -> None:
        self._count, self._low_bits, num_words = (
            buffer[: 8 * _HEADER_WORDS].view("<u8").tolist()
        )
        counts_offset = 8 * (_HEADER_WORDS + num_words)
        lower_offset = counts_offset + 8 * (num_words // 2 + 1)
        self._upper = buffer[8 * _HEADER_WORDS : counts_offset].view("<u8")
        self._ones_before = buffer[counts_offset:lower_offset].view("<u4")[
            : num_words + 1
        ]
        # Expose an 8-byte word at every byte offset so one read fetches a value's low bits regardless of alignment.
        self._lower = np.ndarray(
            len(buffer) - lower_offset - 7, "<i8", buffer, lower_offset, strides=(1,)
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        high = _select_set_bits(self._upper, self._ones_before, positions) - positions
        return high << self._low_bits | self._low(positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``len(self)`` if none) and an exact-match mask."""
        zeros_before = (
            np.arange(len(self._ones_before), dtype=np.uint32) * 64 - self._ones_before
        )
        high = np.minimum(targets >> self._low_bits, zeros_before[-1] - 1)
        low = targets & (1 << self._low_bits) - 1
        inverted = ~self._upper
        end = _select_set_bits(inverted, zeros_before, high) - high
        first = np.where(
            high > 0,
            _select_set_bits(inverted, zeros_before, np.maximum(high - 1, 0))
            - high
            + 1,
            0,
        )
        active_rows = np.flatnonzero(first < end)
        start = first[active_rows]
        stop = end[active_rows]
        target_low = low[active_rows]
        while len(active_rows):
            middle = (start + stop) >> 1
            too_small = self._low(middle) < target_low
            start = np.where(too_small, middle + 1, start)
            stop = np.where(too_small, stop, middle)
            first[active_rows] = start
            pending = np.flatnonzero(start < stop)
            active_rows = active_rows[pending]
            start = start[pending]
            stop = stop[pending]
            target_low = target_low[pending]
        return first, (first < end) & (self._low(first) == low)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._low_bits
        return (
            self._lower[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )


def _select_set_bits(
    words: np.ndarray, ones_before: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the positions of the set bits with the given zero-based ranks."""
    ranks = ranks.astype(np.uint32)
    word_idx = np.searchsorted(ones_before, ranks, "right") - 1
    word = words[word_idx]
    rank = (ranks - ones_before[word_idx]).astype(np.uint8)
    offset = np.zeros(len(word_idx), np.uint8)
    for half_width in (32, 16, 8):
        low_popcount = np.bitwise_count(word & np.uint64((1 << half_width) - 1))
        in_upper_half = (rank >= low_popcount).view(np.uint8)
        rank -= low_popcount * in_upper_half
        word >>= in_upper_half * np.uint8(half_width)
        offset += in_upper_half * np.uint8(half_width)
    return (
        (word_idx << 6)
        + offset
        + _BIT_IN_BYTE.take((word & np.uint64(255)).view(np.int64) * 8 + rank)
    )
