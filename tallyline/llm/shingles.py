"""Word shingles of many texts at once, hashed with numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. A shingle is the 64-bit hash of a
run of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in blocks of about this many bytes, so temporary arrays stay small.
BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i up to ``size``, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of successive runs of rows of about ``size`` bytes; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all words of a block; ``breaks`` marks the bytes that stand between words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = ~breaks[data]
    follows = np.zeros(len(data) + 1, bool)  # position continues the word of the byte before it
    follows[1:-1] = inside[1:] & inside[:-1]
    follows[offsets] = False
    starts = np.flatnonzero(inside & ~follows[:-1])
    ends = np.flatnonzero(inside & ~follows[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * _power_table(_BASE, len(data)), out=sums[1:])
    back = _power_table(pow(_BASE, -1, 1 << 64), len(data))
    return starts, ends, mix((sums[ends] - sums[starts]) * back[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and the number of words before each text."""
    starts, _, hashes = word_spans(data, offsets)
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int,
                   whole_short: bool = True) -> list[np.ndarray]:
    """Hashes of each text's shingles of ``width`` words, in text order, repeats included.

    A text with fewer words has its whole word sequence as one shingle, or none
    if ``whole_short`` is false. A text without words has none.
    """
    words, first = word_hashes(data, offsets)
    factors = _power_table(0xC2B2AE3D27D4EB4F, width + 1)[1:width + 1]
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        runs += words[k:k + len(runs)] * factors[k]
    runs = mix(runs)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            found.append(runs[a:b - width + 1])
        elif b > a and whole_short:
            found.append(mix((words[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            found.append(runs[:0])
    return found
