"""Vectorised hashes of the words of a text, computed on its UTF-8 bytes with numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers stay invertible modulo 2**64
_KEPT = 1 << 16


@dataclass
class _Powers:
    """Powers of the base, kept for words of up to ``_KEPT`` bytes."""

    table: np.ndarray = field(default_factory=lambda: np.ones(1, np.uint64))

    def upto(self, n: int) -> np.ndarray:
        if n > len(self.table):
            size = max(n, 2 * len(self.table), 64)
            table = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE, np.uint64)], dtype=np.uint64)
            if size > _KEPT:
                return table
            self.table = table
        return self.table


_powers = _Powers()

#: True for the separators between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: True for every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

#: Lower-cases A to Z and leaves every other byte alone.
ASCII_LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order (a plain sort beats a hash table on short integer arrays)."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def sorted_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    return values[starts], np.diff(np.r_[starts, len(values)])


def word_hashes(text: str | None, separators: np.ndarray = WHITE_SPACE, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """64-bit hashes of the words of ``text`` in order, A-Z lower-cased.

    ``separators`` marks the bytes between words. For every length in
    ``prefixes`` a further array holds the hash of that many leading bytes of
    each word. A null text has no words.
    """
    data = ASCII_LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    inside = ~separators[data]
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in range(1 + len(prefixes))]
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    position = np.arange(offsets[-1] + lengths[-1]) - np.repeat(offsets, lengths)
    # every byte counts one more than its value, so that NUL bytes at a word's end matter
    terms = (data[inside].astype(np.uint64) + np.uint64(1)) * _powers.upto(int(lengths.max()))[position]
    found = [mix(np.add.reduceat(terms, offsets))]
    for n in prefixes:
        found.append(mix(np.add.reduceat(np.where(position < n, terms, np.uint64(0)), offsets) + np.uint64(n)))
    return found


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words, ascending.

    Fewer words than that count as one run; no words give no shingles.
    """
    if len(words) < 2:
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(_BASE) + words[i : i + len(runs)])
    return sorted_distinct(runs)
