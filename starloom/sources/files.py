"""Scans of raw JSON-lines and CSV trees, with line numbers and load-error reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import cut_lineage

FORMATS = ("json", "csv", "parquet")


def check_format(fmt: str) -> str:
    """Reject an unknown file format before anything is emptied or written."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown file format {fmt!r}; expected one of {FORMATS}")
    return fmt


def scan_json(spark: SparkSession, glob: str, schema: T.StructType | str | None = None,
              drop_malformed: bool = False) -> DataFrame:
    """JSON lines under a (multi-level) glob; an explicit schema avoids an inference pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if drop_malformed:
        reader = reader.option("mode", "DROPMALFORMED")
    return reader.json(glob)


def scan_tree(spark: SparkSession, root: str, pattern: str, fmt: str = "json",
              schema: T.StructType | str | None = None, **options) -> DataFrame:
    """Every file below ``root`` whose name matches ``pattern``, with its path as ``file_name``.

    Rows carry the file they came from, so a later merge can order them by
    path, as a recursive walk in path order would.
    """
    check_format(fmt)
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(root)
    return df.withColumn("file_name", F.col("_metadata.file_path"))


def number_lines(text: DataFrame, file_name: Column) -> DataFrame:
    """(file_name, line_no, line) of a text scan: lines numbered from 1 in each file, however large it is.

    A file is read in blocks, by many tasks. Each line gets its place in its
    block, and the lines of the blocks before it are added. The lines are written
    once, because another scan could cut the files into other blocks.
    """
    lines = cut_lineage(text.select(
        file_name.alias("file_name"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")))
    blocks = lines.groupBy("file_name", "path", "block").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_name").orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1
    # One row a block of a file: small enough to send everywhere, so that no line is moved.
    return lines.join(F.broadcast(blocks.select("path", "block", shift.alias("shift"))), ["path", "block"]).select(
        "file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def scan_lines(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Raw text lines with their file's path and 1-based line number; empty lines count but are left out after the first."""
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(root)
    return number_lines(text, F.col("_metadata.file_path")).where((F.col("line") != "") | (F.col("line_no") == 1))


def lower_case_keys(fields: Column) -> Column:
    """A map with its keys in lower case; the first of keys that differ only by case wins."""
    entries = F.transform(F.map_entries(fields), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    keys = entries["key"]
    firsts = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    return F.map_from_entries(F.when(F.size(F.array_distinct(keys)) < F.size(keys), firsts).otherwise(entries))


def typed_fields(fields: str, schema: T.StructType) -> list[Column]:
    """Columns of ``schema`` from a text map with lower-case keys; a value of another type becomes NULL."""
    return [F.try_element_at(fields, F.lit(f.name.lower())).try_cast(f.dataType).alias(f.name) for f in schema.fields]


def scan_json_ignorecase(spark: SparkSession, root: str, schema: T.StructType, pattern: str = "*") -> DataFrame:
    """JSON lines into typed columns, matching keys regardless of case; see :func:`lower_case_keys` and :func:`typed_fields`."""
    parsed = scan_lines(spark, root, pattern).withColumn("_m", lower_case_keys(F.from_json("line", "map<string,string>")))
    return parsed.select("file_name", "line_no", *typed_fields("_m", schema))


def load_errors(lines: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """One row per rejected value of JSON lines: table, file, line, column, raw value and reason.

    A line that does not parse is reported once, with a NULL column. A value
    that is present but does not cast to its column's type is reported per
    column.
    """
    parsed = lines.withColumn("_m", F.from_json("line", "map<string,string>"))
    bad_line = parsed.where(F.col("_m").isNull() & (F.trim("line") != "")).select(
        F.lit(table).alias("table_name"), "file_name", "line_no", F.lit(None).cast("string").alias("column_name"),
        F.col("line").alias("value"), F.lit("malformed record").alias("reason"))
    lowered = parsed.where(F.col("_m").isNotNull()).withColumn(
        "_m", lower_case_keys(F.col("_m")))
    checks = F.array(*[F.struct(F.lit(f.name).alias("c"), F.try_element_at("_m", F.lit(f.name.lower())).alias("v"),
                                F.lit(f.dataType.simpleString()).alias("t")) for f in schema.fields])
    values = lowered.select("file_name", "line_no", F.explode(checks).alias("x"),
                            *[F.try_element_at("_m", F.lit(f.name.lower())).try_cast(f.dataType).alias(f"_ok_{f.name}")
                              for f in schema.fields])
    failed = None
    for f in schema.fields:
        cond = (F.col("x.c") == f.name) & F.col("x.v").isNotNull() & F.col(f"_ok_{f.name}").isNull()
        failed = cond if failed is None else failed | cond
    bad_value = values.where(failed).select(
        F.lit(table).alias("table_name"), "file_name", "line_no", F.col("x.c").alias("column_name"),
        F.col("x.v").alias("value"), F.concat(F.lit("not a "), F.col("x.t")).alias("reason"))
    return bad_line.unionByName(bad_value)


def file_manifest(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Input files below ``root`` matching ``pattern``: path and size in bytes."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
            .load(root).select("path", "length"))


def scan_csv_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV whose header names the columns; every column is read as text, quotes honoured."""
    return (spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True)
            .csv(path))


def scan_csv_positional(spark: SparkSession, root: str, columns: dict[int, tuple[str, str]],
                        pattern: str = "*.csv") -> DataFrame:
    """CSV files below ``root`` (header skipped), picking and typing fields by position.

    ``columns`` maps a 0-based field position to (name, type). Fields are read
    as text and cast with ``try_cast``, so a bad value becomes NULL.
    """
    raw = (spark.read.option("header", True).option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
           .option("multiLine", True).csv(root))
    names = raw.columns
    return raw.select(*[F.col(f"`{names[i]}`").try_cast(t).alias(n) for i, (n, t) in sorted(columns.items())])


def scan_parquet_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet (partition columns included) resolved to a declared schema by column name, not position."""
    df = spark.read.parquet(path)
    have = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(f"`{have[f.name.lower()]}`").cast(f.dataType) if f.name.lower() in have
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def scan_csv_skip_lines(spark: SparkSession, root: str, schema: str, skip: int, sep: str = ",",
                        pattern: str = "*") -> DataFrame:
    """Typed CSV files whose first ``skip`` lines are headers or notes; fields are cast with ``try_cast``.

    Lines are numbered per file, the first ``skip`` dropped, and the rest parsed
    with the schema.
    """
    fields = [f.strip().split()[0] for f in schema.split(",")]
    types = [f.strip().split(None, 1)[1] for f in schema.split(",")]
    as_text = ", ".join(f"{n} string" for n in fields)
    lines = scan_lines(spark, root, pattern).where((F.col("line_no") > skip) & (F.col("line") != ""))
    parsed = lines.select("file_name", "line_no", F.from_csv("line", as_text, {"sep": sep}).alias("_r"))
    return parsed.select("file_name", "line_no",
                         *[F.col(f"_r.{n}").try_cast(t).alias(n) for n, t in zip(fields, types)])
