"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import cut_lineage


def key_remainder(key: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of a key written as text; it splits rows into folds that never change."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def labelled_sample(labelled: DataFrame, texts: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """Texts of at most ``per_label`` keys of every label, as (label, text).

    The keys with the smallest hashes are taken, so the same rows give the same
    sample on any cluster. A frequent label's keys are first thinned out to about
    twice the number wanted, so that ranking them stays small. The texts are then
    fetched by a join with the chosen keys. These are written first, so that Spark
    knows their size and broadcasts them only if they are few.
    Rows without a label or text take no part.
    """
    turn = F.xxhash64(key)
    order = Window.partitionBy(label).orderBy(turn, key)
    known = labelled.where(F.col(label).isNotNull()).select(key, label)
    large = known.groupBy(label).count().where(F.col("count") > 2 * per_label + 1000).collect()
    above = [(F.col(label) == r[label]) & (turn > int((2 * per_label + 1000) / r["count"] * 2**64) - 2**63) for r in large]
    chosen = cut_lineage(
        known.where(~reduce(Column.__or__, above, F.lit(False))).dropDuplicates([key])
        .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_label).drop("_place")
    )
    return (
        texts.where(F.col("text").isNotNull()).select(key, "text")
        .join(chosen, key).select(F.col(label).alias("label"), "text")
    )
