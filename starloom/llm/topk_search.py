"""Exact top-k search by inner product over whole-number vectors.

Candidates are stored in descending length. All vectors are rotated onto the
principal axes of the data, which puts most of an inner product into the first
components. A query stops at the first candidate too short to reach its k-th
best score so far. Before that, the partial sum over the first components plus
the Cauchy-Schwarz bound of the rest decides which candidates are scored in
full, in exact integers.

Queries go to the candidates in blocks of bounded size, one after the other.
Each pass reads the candidate table once and stores at most k rows a query and
task, so the driver never holds more than one block.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import cut_lineage

TOP = 5
SCALE = 256
QUERY_BLOCK = 8192
FIRST_CANDIDATES = 2048
SLICE = 1024
HEAD_SHARE = 0.25


def usable_vectors(vectors: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """(id, v, length): components as floor(scale * x), and their Euclidean length.

    Rows that are null, empty or hold a null or non-finite component are left
    out; of rows with the same key one is used.
    """
    good = F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    v = F.transform(vector, lambda e: F.floor(e.cast("double") * scale).cast("long"))
    return (
        vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & good)
        .select(F.col(key).cast("long").alias("id"), v.alias("v")).dropDuplicates(["id"])
        .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))
    )


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _by_size(rows: pd.DataFrame):
    """(components, rows) of the vectors of each size; only equal sizes have an inner product."""
    return rows.groupby(rows["v"].map(len))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Right singular vectors of the vectors of each size, strongest first, from their summed outer products."""

    def products(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, part in _by_size(batch):
                v = _stack(part["v"]).astype(float)
                totals[size] = totals.get(size, 0) + v.T @ v
        for size, total in totals.items():
            yield pd.DataFrame({"size": size, "at": np.arange(size * size), "x": total.ravel()})

    sums = (vectors.select("v").mapInPandas(products, "size int, at int, x double")
            .groupBy("size", "at").agg(F.sum("x").alias("x")).orderBy("size", "at").toPandas())
    return {int(n): np.linalg.eigh(part["x"].to_numpy().reshape(n, n))[1][:, ::-1] for n, part in sums.groupby("size")}


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows; floats do the work where every sum stays below 2**53."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if bound < 2**53 else a @ b.T


class QueryBlock:
    """Queries of one size with their best candidates so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, top: int) -> None:
        self.ids, self.vectors, self.axes, self.top = ids, vectors, axes, top
        self.rotated = vectors.astype(float) @ axes
        self.head = max(1, int(len(axes) * HEAD_SHARE))
        self.length = np.linalg.norm(self.rotated, axis=1)
        self.rest = np.linalg.norm(self.rotated[:, self.head :], axis=1)
        self.least = np.full(len(ids), -np.inf)
        self.clear()

    def clear(self) -> None:
        """Forget the candidates found, but not the scores they have to reach."""
        self.query = self.candidate = self.score = np.zeros(0, np.int64)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in candidates, given in descending length."""
        rotated = vectors.astype(float) @ self.axes
        length, rest = np.linalg.norm(rotated, axis=1), np.linalg.norm(rotated[:, self.head :], axis=1)
        for start in range(0, len(ids), SLICE):
            part = slice(start, start + SLICE)
            slack = 1e-9 * (1 + self.length * length[start])  # rounding of the rotated sums
            rows = np.flatnonzero(self.length * length[start] + slack >= self.least)
            if not len(rows):
                break
            bound = self.rotated[rows, : self.head] @ rotated[part, : self.head].T + np.outer(self.rest[rows], rest[part])
            possible = bound >= (self.least - slack)[rows, None]
            some, columns = possible.any(1), np.flatnonzero(possible.any(0))
            rows = rows[some]
            scores = exact_products(self.vectors[rows], vectors[part][columns])
            found = ids[part][columns]
            q, c = np.nonzero((scores >= self.least[rows, None]) & (found != self.ids[rows, None]))
            self._merge(rows[q], found[c], scores[q, c])

    def _merge(self, query: np.ndarray, candidate: np.ndarray, score: np.ndarray) -> None:
        query, candidate, score = (np.r_[a, b] for a, b in ((self.query, query), (self.candidate, candidate), (self.score, score)))
        order = np.lexsort((candidate, ~score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.top
        self.query, self.candidate, self.score = query[best], candidate[order][best], score[order][best]
        full = place[best] == self.top - 1
        self.least[self.query[full]] = np.maximum(self.least[self.query[full]], self.score[full])


def _search(blocks: dict[int, QueryBlock]):
    def search(batches):
        for batch in batches:
            for size, part in _by_size(batch):
                if size in blocks:
                    part = part.sort_values(["length", "id"], ascending=[False, True])
                    blocks[size].search(part["id"].to_numpy(np.int64), _stack(part["v"]))
        for b in blocks.values():
            yield pd.DataFrame({"query_id": b.ids[b.query], "vec_id": b.candidate, "score": b.score})

    return search


def top_products(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score) of every query's ``top`` highest inner products with all other rows.

    ``is_query`` is a condition on ``id``, the key as a whole number. Equal
    scores go to the smaller key. Vectors of different sizes do not meet.
    """
    usable = usable_vectors(vectors, key, vector)
    parts = max(1, vectors.sparkSession.sparkContext.defaultParallelism)
    stored = cut_lineage(usable.repartitionByRange(parts, F.desc("length"), "id"))
    axes = principal_axes(stored)
    queries = stored.where(is_query)
    passes = queries.count() // QUERY_BLOCK + 1
    longest = stored.orderBy(F.desc("length"), "id").limit(FIRST_CANDIDATES).toPandas()
    found = []
    for i in range(passes):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toPandas()
        blocks = {n: QueryBlock(part["id"].to_numpy(np.int64), _stack(part["v"]), axes[n], top) for n, part in _by_size(block)}
        for size, part in _by_size(longest):  # the longest candidates tell what a score has to reach
            if size in blocks:
                blocks[size].search(part["id"].to_numpy(np.int64), _stack(part["v"]))
                blocks[size].clear()
        found.append(cut_lineage(stored.mapInPandas(_search(blocks), "query_id long, vec_id long, score long")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return top_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("id") % 50 == 0)
