"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked, every pair compared exactly.

Equal fingerprints form one class. Classes are sorted into tiles by their number
of set bits. Two fingerprints whose numbers of set bits differ by more than the
radius cannot be linked, so such tiles never meet. All others are compared with
exclusive-or and bit counts. Only a spanning forest of the links leaves a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.llm.skew import join_classes
from starloom.session import cut_lineage

SHINGLE_WORDS = 4
SEED = 42
RADIUS = 4
TILE = 32_768
_PARTS = 1 << 32  # tile numbers: set bits times this, plus the part
_COMPARED = 1 << 20  # pairs of fingerprints held at a time
_SHINGLES = 100_000  # shingles of a text hashed at a time


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; a bit is set if over half the hashes have it.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Fewer
    words than ``size`` count as one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(size, len(words))
    starts = np.r_[0, ends[:-1] + 1][: len(words) - size + 1].tolist()
    stops, ones = ends[size - 1 :].tolist(), np.zeros(64, np.int64)
    for k in range(0, len(starts), _SHINGLES):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(starts[k : k + _SHINGLES], stops[k : k + _SHINGLES])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def text_fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column, as the long with the same 64 bits."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64))

    return fingerprints.asNondeterministic()(text)


def near_forest(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all pairs (one of ``a``, one of ``b``) within ``radius`` bits connect.

    Links are pairs of positions in ``a`` followed by ``b``, one at most for each position.
    """
    label = np.arange(len(a) + len(b))
    rows = max(1, _COMPARED // max(1, len(b)))
    for start in range(0, len(a), rows):
        i, j = np.nonzero(np.bitwise_count(a[start : start + rows, None] ^ b) <= radius)
        i, j = i + start, j + len(a)
        while len(i):  # hang the larger label of each pair below the smaller one until none differ
            x, y = label[i], label[j]
            apart = x != y
            i, j, x, y = i[apart], j[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
    hung = np.flatnonzero(label != np.arange(len(label)))
    return hung, label[hung]


def _compare(radius: int):
    """Links between the two tiles of a group; a tile that is alone in its group is compared with itself."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        bits, second = rows["bits"].to_numpy(), rows["second"].to_numpy()
        a = bits[~second]
        b = bits[second] if second.any() else a
        i, j = near_forest(a.view(np.uint64), b.view(np.uint64), radius)
        both = np.r_[a, b]
        return pd.DataFrame({"a": both[i], "b": both[j]})

    return compare


def near_links(classes: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``bits`` as all pairs within ``radius`` bits would.

    A tile holds fingerprints with one number of set bits, of which there are
    65. Numbers with more than ``tile`` fingerprints are dealt out to several tiles.
    """
    ones = classes.select("bits", F.bit_count("bits").cast("long").alias("ones"))
    counts = cut_lineage(ones.groupBy("ones").agg(F.ceil(F.count("*") / tile).alias("parts")))
    first = F.col("ones") * _PARTS
    tiles = counts.select("ones", F.explode(F.sequence(first, first + F.col("parts") - 1)).alias("tile"))
    near = tiles.select(F.col("tile").alias("low"), F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"))
    pairs = near.join(tiles.withColumnRenamed("tile", "high"), "ones").where("low <= high").select("low", "high")
    sides = pairs.select("low", "high", F.col("low").alias("tile"), F.lit(False).alias("second")).union(
        pairs.where("low < high").select("low", "high", "high", F.lit(True)))
    placed = ones.join(counts, "ones").select("bits", (first + F.pmod(F.xxhash64("bits"), "parts")).alias("tile"))
    return placed.join(sides, "tile").drop("tile").groupBy("low", "high").applyInPandas(_compare(radius), "a long, b long")


def simhash_components(docs: DataFrame, key: str = "doc_id", size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(key, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is the
    smallest key that links reach, the row's own included. Texts without a word,
    null ones too, share fingerprint zero. Each row is a document of its own, also
    where keys repeat; a null key is passed over when the smallest is chosen.
    Other columns are ignored.
    """
    seen = cut_lineage(docs.select(F.col(key).alias("doc"), text_fingerprint(F.col("text"), size).alias("bits")))
    classes = cut_lineage(seen.groupBy("bits").agg(F.min("doc").alias("first"), F.count("*").alias("n")))
    groups = cut_lineage(connected_components(near_links(classes, radius)).withColumnRenamed("node", "bits"))
    smallest = groups.join(classes, "bits").groupBy("component").agg(F.min("first").alias("smallest"))
    named = classes.join(groups.join(smallest, "component"), "bits", "left").select(
        "bits", F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("smallest")).alias("component_id"), "n")
    return join_classes(seen, cut_lineage(named), "bits", "n").select(
        F.col("doc").alias(key), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
