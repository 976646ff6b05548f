"""Training batches with little padding: length buckets chosen by dynamic programming.

All sequences of a batch are padded to the length of their bucket. The bucket
lengths minimise the padding over the histogram of all documents, and each
batch takes as many sequences as a token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tokens import token_count, vocabulary_path
from starloom.session import cut_lineage

BUCKETS = 12
TOKEN_BUDGET = 32_768
STEPS_PER_OCTAVE = 64
BATCHES_PER_SHARD = 16


def rounded_length(length: Column) -> Column:
    """Length rounded up so that each doubling of lengths has ``STEPS_PER_OCTAVE`` steps.

    It keeps the histogram at a few hundred to a few thousand rows, whatever
    the number and the lengths of the documents; lengths up to 64 stay exact.
    """
    step = F.greatest(F.lit(1.0), F.pow(2.0, F.ceil(F.log2(length.cast("double"))) - int(np.log2(STEPS_PER_OCTAVE))))
    return (F.ceil(length / step) * step).cast("long")


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` of the ascending ``lengths`` that minimise the padded total; the longest is one of them."""
    n = len(lengths)
    if not n:
        return []
    documents = np.r_[0, np.cumsum(counts)]
    # cost[i, j]: padded tokens if the lengths i .. j share a bucket
    cost = np.where(np.arange(n)[:, None] <= np.arange(n), (documents[1:] - documents[:-1, None]) * lengths.astype(float), np.inf)
    best, cuts = cost[0], []
    for _ in range(min(buckets, n) - 1):
        total = np.vstack([best, best[:-1, None] + cost[1:]])  # row i > 0: the last bucket starts at length i
        cuts.append(total.argmin(0))
        best = total.min(0)
    chosen, end = [], n - 1
    for cut in reversed(cuts):
        chosen.append(int(lengths[end]))
        if not cut[end]:
            break
        end = cut[end] - 1
    else:
        chosen.append(int(lengths[end]))
    return sorted(set(chosen))


def pack(lengths: DataFrame, key: str = "doc_id", buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Batch of every sequence: (key, n_tokens, padded_length, batch, slot).

    ``lengths`` has ``key`` and ``n_tokens`` (null counts as 0). ``batch`` names
    the padded length, a shard and a number within it; ``slot`` counts from 0
    inside the batch. A sequence longer than the budget gets a batch of its own.
    Large buckets split into shards by key hash, so that no task has to number
    a whole bucket; only the last batch of a shard can have room left.
    """
    lengths = cut_lineage(lengths.select(F.col(key), F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")))
    rounded = rounded_length(F.greatest("n_tokens", F.lit(1)))
    histogram = lengths.groupBy(rounded.alias("length")).count().orderBy("length").toPandas()
    values, counts = histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    chosen = bucket_lengths(values, counts, buckets) or [1]
    sizes = np.diff(np.r_[0, [counts[values <= c].sum() for c in chosen]])
    rows = [max(1, budget // c) for c in chosen]
    shards = [max(1, int(s) // (r * BATCHES_PER_SHARD)) for s, r in zip(sizes, rows)]
    pick = lambda of: F.element_at(F.array(*map(F.lit, of)), F.col("_bucket"))
    bucket = sum((F.col("n_tokens") > c).cast("int") for c in chosen[:-1]) + F.lit(1)
    order = Window.partitionBy("_bucket", "_shard").orderBy(key, "n_tokens")
    return (
        lengths.withColumn("_bucket", bucket)
        .withColumn("_shard", F.pmod(F.xxhash64(key, F.lit(1)), pick(shards)))
        .withColumn("_place", F.row_number().over(order) - 1)
        .select(key, "n_tokens", pick(chosen).cast("long").alias("padded_length"),
                F.concat_ws("-", pick(chosen), "_shard", F.floor(F.col("_place") / pick(rows))).alias("batch"),
                (F.col("_place") % pick(rows)).cast("int").alias("slot"))
    )


def pack_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Batches of tokenised documents, one end token included in every length; null texts count as empty."""
    count = token_count(F.col("text"), vocabulary or vocabulary_path())
    return pack(docs.select("doc_id", (count + 1).alias("n_tokens")))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch of every document."""
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
