"""The arrivals star as named tables, and a dictionary of their columns read through those names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans.arrivals.cleaning import write_clean_tables
from starloom.plans.arrivals.star import build_star
from starloom.session import run_dir, use_utc
from starloom.sources.sinks import reset_tables

# Published name of each star table.
STAR_TABLES = {t: f"arrivals_{t}" for t in ("fact", "state", "tourist", "airport", "arrival_date")}


def publish_star(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Load the arrivals star, then drop and recreate its tables under fixed names that stay open to SQL."""
    use_utc(spark)
    folder = run_dir(spark, "arrivals_star")
    write_clean_tables(spark, data_dir, f"{folder}/clean")
    star = build_star(spark, f"{folder}/clean", f"{folder}/star")
    for table, name in STAR_TABLES.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in star[table].schema.fields)
        reset_tables(spark, {name: columns}, f"{folder}/published")
        star[table].write.insertInto(name)
    return STAR_TABLES


def describe_columns(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column, exact and from one scan; floating-point values count to 6 decimals."""
    def value(field: T.StructField) -> Column:
        return F.round(field.name, 6) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else F.col(f"`{field.name}`")

    fields = df.schema.fields
    one = df.agg(F.count("*").alias("n"), *(F.count(f"`{f.name}`").alias(f"_c{i}") for i, f in enumerate(fields)),
                 *(F.count_distinct(value(f)).alias(f"_d{i}") for i, f in enumerate(fields)))
    rows = F.explode(F.array(*(F.struct(
        F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"), F.col("n").alias("row_count"),
        (F.col("n") - F.col(f"_c{i}")).alias("null_count"), F.col(f"_d{i}").alias("distinct_count")) for i, f in enumerate(fields))))
    return one.select(F.lit(table).alias("table_name"), rows.alias("r")).select("table_name", "r.*")


def arrivals_star_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the arrivals star and describe every column of its named tables."""
    names = publish_star(spark, data_dir)
    return reduce(DataFrame.unionByName, (describe_columns(spark.table(name), table) for table, name in names.items()))
