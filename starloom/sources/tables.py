"""Reading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table; naming ``columns`` keeps the scan to them."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
