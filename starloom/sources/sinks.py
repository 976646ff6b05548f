"""Writers and load modes: overwrite, partitioned, CSV, append, truncate-insert, layouts."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_MODES = ("append", "truncate_insert", "staged_append")


def sink_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet folder with ``df``."""
    df.write.mode("overwrite").parquet(path)


def sink_partitioned(df: DataFrame, path: str, cols: list[str], dynamic: bool = False, gather: bool = True) -> None:
    """Write Parquet partitioned by ``cols``.

    A rebalance hint clusters rows by the partition columns, so each task
    writes few folders, while adaptive execution splits a partition value
    that holds too many rows (one busy month) over several tasks instead of
    one. ``dynamic`` replaces only the partitions present in ``df`` and
    leaves the rest of the folder untouched. ``gather=False`` leaves out the
    rebalance, for rows whose partitions already lie together.
    """
    writer = (df.hint("rebalance", *cols) if gather else df).write.mode("overwrite").partitionBy(*cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_if_there(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None where nothing has been written yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def replace_partitioned(df: DataFrame, path: str, cols: list[str], dynamic: bool = False, gather: bool = True) -> DataFrame:
    """``sink_partitioned``, then the table as it now reads, also where it has no row.

    A partitioned write of no rows leaves no file, so an empty table gets one
    that tells its columns.
    """
    sink_partitioned(df, path, cols, dynamic, gather)
    back = read_if_there(df.sparkSession, path)
    if back is None:
        sink_parquet(df.limit(0), path)
        back = df.sparkSession.read.parquet(path)
    return back


# Marker that keeps NULL apart from the empty string in quoted CSV.
NULL_MARKER = "\\N"


def sink_csv(df: DataFrame, path: str, quote_all: bool = False, null_value: str | None = None) -> None:
    """CSV with a header, optionally quoting every field; text is written exactly, spaces included.

    ``null_value`` writes NULL as a marker (such as ``NULL_MARKER``) so that it
    reads back as NULL while an empty string reads back as empty.
    """
    writer = (df.write.mode("overwrite").option("header", True).option("quoteAll", quote_all)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def scan_csv_typed(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True,
                   null_value: str | None = None) -> DataFrame:
    """Typed CSV that keeps text exactly (spaces, quoted line breaks)."""
    reader = (spark.read.schema(schema).option("header", header).option("sep", sep).option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def layout_query_table(df: DataFrame, partition_key: list[str], clustering: list[str],
                       partitions: int | None = None) -> DataFrame:
    """Arrange rows so one partition key's rows sit together, sorted by the clustering columns.

    Range partitioning on the whole key (partition key, then clustering)
    keeps each key's rows contiguous and splits a hot key over adjacent
    partitions instead of sending it to one task.
    """
    key = partition_key + clustering
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *key).sortWithinPartitions(*key)


def layout_distributed(df: DataFrame, table: str, dist_key: str, sort_key: str | None, buckets: int,
                       path: str | None = None) -> None:
    """Save ``df`` as a catalog table bucketed on ``dist_key`` (and sorted on ``sort_key``).

    Two tables bucketed on the same key into the same number of buckets join
    without a shuffle on either side. Rows are brought together by bucket
    first, so each bucket is one file.
    """
    writer = df.repartition(buckets, dist_key).write.mode("overwrite").format("parquet").bucketBy(buckets, dist_key)
    if sort_key:
        writer = writer.sortBy(sort_key)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def check_load_mode(mode: str) -> str:
    """Reject an unknown load mode before any table is touched."""
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    return mode


def align_to(df: DataFrame, columns: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` by name; columns ``df`` lacks become typed NULLs, extra ones are ignored."""
    types = types or {}
    have = set(df.columns)
    return df.select(*[F.col(c) if c in have else F.lit(None).cast(types.get(c, "string")).alias(c)
                       for c in columns])


def load_table(spark: SparkSession, df: DataFrame, path: str, mode: str, columns: list[str] | None = None,
               partition_by: list[str] | None = None) -> DataFrame:
    """Load ``df`` into the Parquet table at ``path`` and return the table as it now reads.

    ``truncate_insert`` replaces the table (full refresh, the default for
    dimensions). ``append`` and ``staged_append`` add rows aligned by name to
    the table's columns (the default for facts).
    """
    check_load_mode(mode)
    if columns:
        df = align_to(df, columns)
    writer = df.write.mode("overwrite" if mode == "truncate_insert" else "append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def reset_tables(spark: SparkSession, specs: dict[str, str], location: str, drop: bool = True) -> None:
    """Drop and recreate catalog tables from ``name -> DDL column list`` specs, stored under ``location``.

    A recreated table gets a fresh folder, so it starts empty without deleting
    any earlier files. With ``drop=False`` only missing tables are created.
    """
    for name, columns in specs.items():
        if drop:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        folder = f"{location}/{name}/{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{folder}'")


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Name DataFrames as temporary views and run one SQL statement over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
