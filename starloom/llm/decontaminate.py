"""Benchmark decontamination by greedy string tiling.

A document that shares a short run of words with a benchmark item is compared
with it: the longest common run is marked in both, then the next longest among
the words still free, and so on. The marked share of the item tells a leak,
also where its parts appear in another order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.hashing import NOT_ALPHANUMERIC, mix, word_hashes

LEAST_TILE = 5
LEAST_COVERAGE = 0.5
BLOCK_BYTES = 16_000_000
_BASE = np.uint64(0xD6E8FEB86659FD93)
#: Characters of scripts that write no blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff]")


def _words(text: str | None) -> np.ndarray:
    """Word hashes without case and punctuation; each character of a script without blanks is a word."""
    text = (text or "").lower()
    return word_hashes(text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text), NOT_ALPHANUMERIC)[0]


class RunHashes:
    """Karp-Rabin hashes of every run of words, for any length, from one pass of prefix sums."""

    def __init__(self, words: np.ndarray, positions: np.ndarray, span: int) -> None:
        self.words, self.positions = words, positions
        self.free = np.ones(len(words), bool)
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(span, _BASE, np.uint64)], dtype=np.uint64)
        self.sums = np.r_[np.uint64(0), np.cumsum(words * self.powers[: len(words)], dtype=np.uint64)]
        self.span = span

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of ``length`` neighbouring words that are all free."""
        taken = np.r_[0, np.cumsum(~self.free)]
        starts = np.arange(len(self.words) - length + 1)
        starts = starts[(taken[starts + length] == taken[starts])
                        & (self.positions[starts + length - 1] - self.positions[starts] == length - 1)]
        return starts, (self.sums[starts + length] - self.sums[starts]) * self.powers[self.span - starts]


def tiled_words(item: np.ndarray, text: np.ndarray, positions: np.ndarray, least: int) -> int:
    """Words of ``item`` covered by non-overlapping common runs of at least ``least`` words, longest first.

    ``positions`` are the places of ``text``'s words in its document; only
    neighbours there form runs.
    """
    span = max(len(item), len(text))
    a, b = RunHashes(item, np.arange(len(item)), span), RunHashes(text, positions, span)

    def common(length: int) -> tuple[int, int] | None:
        (at, left), (to, right) = a.runs(length), b.runs(length)
        shared = np.flatnonzero(np.isin(left, right))
        for i in shared[:1]:
            return int(at[i]), int(to[np.argmax(right == left[i])])
        return None

    covered, longest = 0, min(len(item), len(text))
    while longest >= least:
        low, high, found = least, longest, None
        while low <= high:  # a common run of some length holds one of every shorter length
            middle = (low + high + 1) // 2
            match = common(middle)
            if match:
                found, low = (middle, *match), middle + 1
            else:
                high = middle - 1
        if not found:
            break
        longest, i, j = found
        a.free[i : i + longest] = False
        b.free[j : j + longest] = False
        covered += longest
    return covered


@dataclass
class BenchmarkBlock:
    """Items of one block and the sorted hashes of their seeds."""

    ids: list[int]
    items: list[np.ndarray]
    least: int
    coverage: float

    def __post_init__(self) -> None:
        seeds = [self._seeds(w) for w in self.items]
        hashes = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(hashes, kind="stable")
        self.seeds = hashes[order]
        self.owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])[order]

    def _seeds(self, words: np.ndarray) -> np.ndarray:
        n = len(words) - self.least + 1
        runs = np.zeros(max(n, 0), np.uint64)
        for i in range(self.least if n > 0 else 0):
            runs = mix(runs * _BASE + words[i : i + n])
        return runs

    def leaks(self, text: str | None) -> list[tuple[int, float]]:
        """(item id, share of its words found) of every item that the text leaks."""
        words = _words(text)
        seeds = self._seeds(words)
        if not len(seeds) or not len(self.seeds):
            return []
        first, last = np.searchsorted(self.seeds, seeds), np.searchsorted(self.seeds, seeds, "right")
        hits = np.flatnonzero(last > first)
        if not len(hits):
            return []
        n = (last - first)[hits]
        places = np.repeat(first[hits] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        owners, starts = self.owner[places], np.repeat(hits, n)
        found = []
        for item in np.unique(owners):
            inside = np.zeros(len(words) + 1, np.int64)
            own = np.unique(starts[owners == item])
            inside[own] += 1
            np.subtract.at(inside, own + self.least, 1)
            positions = np.flatnonzero(np.cumsum(inside)[:-1])
            size = len(self.items[item])
            if len(positions) >= self.coverage * size:
                share = tiled_words(self.items[item], words[positions], positions, self.least) / size
                if share >= self.coverage:
                    found.append((self.ids[item], float(share)))
        return found


def benchmark_blocks(benchmark: DataFrame, least: int = LEAST_TILE, coverage: float = LEAST_COVERAGE,
                     block_bytes: int = BLOCK_BYTES):
    """Blocks of benchmark items whose texts take about ``block_bytes``; only one is in memory at a time.

    Items that are null or have fewer than ``least`` words are too short to
    prove a leak and take no part.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(total // block_bytes) + 1
    for i in range(n):
        rows = (benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull())
                .where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).select("item_id", "text").distinct().collect())
        items = [(r["item_id"], w) for r in sorted(rows) if len(w := _words(r["text"])) >= least]
        if items:
            yield BenchmarkBlock([i for i, _ in items], [w for _, w in items], least, coverage)


def _leaks(block: BenchmarkBlock, text: Column) -> Column:
    @F.pandas_udf("array<struct<item_id: long, coverage: double>>")
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "coverage": c} for i, c in block.leaks(t)] for t in texts], dtype=object)

    return leaks.asNondeterministic()(text)  # evaluated once, however often it is used


def leaked_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, item_id, coverage) of every benchmark item that a document leaks; clean documents have no row.

    The documents stay where they are: each block of items goes to them. Null
    and empty texts leak nothing; repeated rows are reported each.
    """
    found = None
    for block in benchmark_blocks(benchmark):
        part = docs.select(key, F.explode(_leaks(block, F.col("text"))).alias("leak")).select(key, "leak.*")
        found = part if found is None else found.union(part)
    return docs.select(key, F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("coverage")).where("false") if found is None else found


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it leaks."""
    return leaked_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that leak no benchmark item, all columns kept."""
    columns, verdict = docs.columns, "_" + "_".join(docs.columns)  # longer than any column's name, so it clashes with none
    for block in benchmark_blocks(benchmark):
        docs = docs.withColumn(verdict, _leaks(block, docs["text"])).where(F.size(f"`{verdict}`") == 0).drop(verdict)
    return docs.select(*(f"`{c}`" for c in columns))
