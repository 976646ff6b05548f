"""Periodic runs in texts: stretches in which the same few words repeat over and over.

A run is a stretch of words with smallest period q that no neighbouring word
extends. Runs are found from Lyndon roots: every run holds a Lyndon word as long
as its period, which is the longest Lyndon word from its start on, either under an
order of the words or under the reverse one. The first phase of a grouping suffix
sorter finds these longest Lyndon words, without sorting the suffixes. Each root is
then extended to both sides as long as the words one period apart are equal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_REPEATS = 4
RUN_TYPE = "array<struct<start: long, length: long, period: long>>"


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position of ``letters`` (every number below the largest occurs).

    Positions are grouped by their letter. From the highest group down, each
    member hands its group's word to the nearest position on its left that lies
    in a lower group. Positions that got equally many copies leave their group
    for a new one just above it. No position is handed out twice, so the
    number of moves is linear.
    """
    n, top = len(letters), max(letters, default=-1)
    group, length = list(letters), [1] * n
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for i, letter in enumerate(letters):
        members[letter].append(i)
    lower, higher = list(range(-1, top)), list(range(1, top + 2))
    higher[top:] = [-1] * len(higher[top:])
    left = list(range(n + 1))  # left[i + 1]: way to the nearest position up to i in a lower group; 0 is none
    while top >= 0:
        part = [i for i in members[top] if group[i] == top]
        for i in part:
            left[i + 1] = i
        copies: dict[int, int] = {}
        for i in part:
            j = i
            while left[j] != j:
                left[j] = left[left[j]]
                j = left[j]
            if j:
                copies[j - 1] = copies.get(j - 1, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, count in copies.items():
            moved.setdefault((count, group[j]), []).append(j)
        for count, old in sorted(moved, reverse=True):  # most copies first: they end up highest
            new, above = len(members), higher[old]
            members.append(moved[count, old])
            lower.append(old)
            higher.append(above)
            higher[old] = new
            if above >= 0:
                lower[above] = new
            for j in members[new]:
                group[j] = new
                length[j] += count * length[part[0]]
        top = lower[top]
    return length


def common_extension(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading elements that two arrays share, compared in steps of growing size."""
    n, done, step = min(len(a), len(b)), 0, 16
    while done < n:
        differ = a[done : min(done + step, n)] != b[done : min(done + step, n)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return n


def _runs(words: np.ndarray, least_words: int, repeats: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs of ``words``, numbered densely from 0."""
    found = set()
    for letters in (words, words.max() - words):
        length = np.array(lyndon_lengths(letters.tolist()))
        # a run of r periods holds r - 1 whole roots in a row, the first of them within its first period
        here = np.arange(len(words))
        for k in range(1, repeats - 1):
            here = here[here + k * length[here] < len(words)]
            here = here[length[here + k * length[here]] == length[here]]
        ends: dict[int, int] = {}
        for i in here.tolist():
            period = int(length[i])
            if i + period <= ends.get(period, 0):
                continue  # a later root of a run seen before
            start = i - common_extension(words[:i][::-1], words[: i + period][::-1])
            end = i + period + common_extension(words[i:], words[i + period :])
            ends[period] = end
            if end - start >= max(least_words, repeats * period):
                found.add((start, end - start, period))
    return found


def _repetitive_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) whose triples of words all occur three times or more; every run lies within one."""
    triples = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    triples = triples[:-2] + (triples[1:-1] >> np.uint64(7)) + (triples[2:] >> np.uint64(17))  # a clash only adds words to look at
    order = np.argsort(triples, kind="stable")
    ordered = triples[order]
    thrice = np.flatnonzero(ordered[2:] == ordered[:-2])
    if not len(thrice):
        return []
    inside = np.zeros(len(words) + 1, bool)
    for i in range(3):
        for k in range(3):
            inside[order[thrice + i] + k] = True
    edges = np.flatnonzero(np.diff(np.r_[False, inside]))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def find_runs(words: list, least_words: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``least_words`` (5 or more) words and ``repeats`` (4 or more) periods, by start, then period."""
    if len(words) < max(least_words, repeats):
        return []
    numbers: dict = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    found = []
    for start, end in _repetitive_stretches(ids):
        part = np.unique(ids[start:end], return_inverse=True)[1]
        found += [(start + s, n, p) for s, n, p in _runs(part, least_words, repeats)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that a run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)] if runs else words


def word_runs(text: Column, least_words: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> Column:
    """Struct of a text's ``n_words``, its ``runs`` and the text ``collapsed`` to one period of each run.

    Words are runs of anything but ASCII white space, compared exactly, and
    numbered from 0; the collapsed text joins them by single spaces. Null and
    empty texts have no words, no runs and an empty collapsed text.
    """

    @F.pandas_udf(f"n_words long, runs {RUN_TYPE}, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = (value or "").encode("utf-8", "surrogatepass").split()
            runs = find_runs(words, least_words, repeats)
            rows.append((len(words), [dict(start=s, length=n, period=p) for s, n, p in runs],
                         b" ".join(collapse(words, runs)).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return search.asNondeterministic()(text)  # evaluated once, however often its fields are used


def find_word_runs(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, n_words, runs, collapsed) of every row of ``docs``; repeated rows and null keys stay, other columns are ignored."""
    return docs.select(key, word_runs(F.col("text")).alias("found")).select(key, "found.*")
