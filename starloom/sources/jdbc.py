"""Relational databases over JDBC: replace a table, and read one back split into key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10_000) -> None:
    """Replace ``table`` with ``df`` (drop-and-create on each write, so rewriting never duplicates rows)."""
    (df.write.mode("overwrite").option("truncate", "false").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                          properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries over a numeric ``key``.

    The key's bounds come from one small aggregate query; each task then reads
    its own slice of the key range.
    """
    props = properties or {}
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props)
              .select(F.col("lo").cast("long"), F.col("hi").cast("long")).first())
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                           numPartitions=partitions, properties=props)
