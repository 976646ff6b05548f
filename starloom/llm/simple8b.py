"""Simple-8b coding of whole numbers into 64-bit words, packed and unpacked with numpy.

The top four bits of a word select how many numbers share its other 60 bits.
Numbers of more than 60 bits escape into two words with 32 bits each.
"""

from __future__ import annotations

import numpy as np

#: (numbers in a word, bits of each), by selector.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE_LOW, ESCAPE_HIGH = 14, 15
_COUNTS = np.array([n for n, _ in LAYOUTS] + [1, 0])


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.uint64(1) << np.arange(64, dtype=np.uint64), values, "right").astype(np.uint8)


def pack(values: np.ndarray) -> np.ndarray:
    """Words that hold the unsigned 64-bit ``values``; each takes as many as fit, the last is filled up with zeros."""
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64)
    bits = np.r_[_bit_lengths(values), np.zeros(LAYOUTS[0][0], np.uint8)]
    widest = {1: bits}  # largest bit length among so many numbers from each place
    for size in (2, 4, 8, 16, 32):
        half = widest[size // 2]
        widest[size] = np.maximum(half, np.r_[half[size // 2 :], np.zeros(size // 2, np.uint8)])
    selector = np.full(n, ESCAPE_LOW, np.uint8)
    for s in reversed(range(len(LAYOUTS))):
        count, width = LAYOUTS[s]
        part = 1 << (count.bit_length() - 1)
        most = np.maximum(widest[part][:n], widest[part][count - part : count - part + n])
        selector[most <= width] = s
    jump = np.r_[np.minimum(np.arange(n) + _COUNTS[selector], n), n]
    starts = np.zeros(1, np.int64)
    while True:  # each turn doubles the number of word starts known
        more = jump[starts]
        more = more[more < n]
        if not len(more):
            break
        starts, jump = np.r_[starts, more], jump[jump]
    starts.sort()
    chosen = selector[starts]
    escaped = chosen == ESCAPE_LOW
    places = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + escaped.sum(), np.uint64)
    padded = np.r_[values, np.zeros(LAYOUTS[0][0], np.uint64)]
    for s, (count, width) in enumerate(LAYOUTS):
        own = np.flatnonzero(chosen == s)
        if len(own):
            parts = padded[starts[own, None] + np.arange(count)] << (np.arange(count, dtype=np.uint64) * np.uint64(width))
            words[places[own]] = np.bitwise_or.reduce(parts, axis=1) | np.uint64(s) << np.uint64(60)
    large = values[starts[escaped]]
    words[places[escaped]] = large & np.uint64(0xFFFFFFFF) | np.uint64(ESCAPE_LOW) << np.uint64(60)
    words[places[escaped] + 1] = large >> np.uint64(32) | np.uint64(ESCAPE_HIGH) << np.uint64(60)
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers that ``words`` hold."""
    selector = (words >> np.uint64(60)).astype(np.uint8)
    counts = _COUNTS[selector]
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    payload = words & np.uint64((1 << 60) - 1)
    for s, (count, width) in enumerate(LAYOUTS):
        own = np.flatnonzero(selector == s)
        if len(own):
            parts = payload[own, None] >> (np.arange(count, dtype=np.uint64) * np.uint64(width))
            values[starts[own, None] + np.arange(count)] = parts & np.uint64((1 << width) - 1)
    low = np.flatnonzero(selector == ESCAPE_LOW)
    values[starts[low]] = payload[low] | payload[low + 1] << np.uint64(32)
    return values[:n]
