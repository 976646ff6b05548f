"""Surrogate keys: dense sequences that continue across loads, and unique ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import cut_lineage


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def key_sequence(df: DataFrame, order: list[Column | str], key: str = "id", start: int = 1,
                 partitions: int | None = None) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` following ``order``, with no gaps.

    ``order`` must be a total order (unique per row) for the numbering to be
    repeatable. Rows are range-partitioned on ``order`` (balanced even when one
    value of a leading column is hot), sorted inside each partition, and
    numbered by position. The staged rows are materialised once so that the
    per-partition counts and the numbering see the same rows; the counts (one
    row per partition) give each partition its offset. No step funnels all rows
    into one task.
    """
    n = _partitions(df, partitions)
    return key_dense(df.repartitionByRange(n, *order).sortWithinPartitions(*order), key, start)


def key_dense(df: DataFrame, key: str = "id", start: int = 0) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` with no gaps, partition by partition in the order they have.

    Rows are not moved: they are written once with their position in their
    partition, and the row counts of the partitions give the offsets.
    """
    pid = F.spark_partition_id()
    # The lower 33 bits of monotonically_increasing_id are the row's position inside its partition.
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    staged = cut_lineage(df.withColumn("_kpart", pid).withColumn("_kpos", position))
    sizes = staged.groupBy("_kpart").agg(F.count(F.lit(1)).alias("_kn"))
    before = Window.orderBy("_kpart").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_kpart", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_koff"))
    # One row per partition of the staged data: a size bound known up front.
    numbered = staged.join(F.broadcast(offsets), "_kpart")
    cols = [c for c in df.columns]
    return numbered.select((F.lit(start) + F.col("_koff") + F.col("_kpos")).cast("long").alias(key), *cols)


def next_key_start(target: DataFrame, key: str) -> int:
    """The first key a new load should use: one after the target's largest key (1 when empty)."""
    top = target.agg(F.max(key).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def key_unique(df: DataFrame, key: str = "id") -> DataFrame:
    """A unique whole-number id per row, with gaps; values depend on the input partitioning."""
    return df.select(F.monotonically_increasing_id().alias(key), *df.columns)
