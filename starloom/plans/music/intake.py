"""Intake of raw log files: shipped JSON lines with a quarantine, and event CSV files in line order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.files import lower_case_keys, number_lines, typed_fields

_NUMBERS = {"itemInSession": T.IntegerType(), "length": T.DoubleType(), "registration": T.LongType(), "sessionId": T.LongType(),
            "status": T.IntegerType(), "ts": T.LongType()}
EVENT_SCHEMA = T.StructType([T.StructField(name, _NUMBERS.get(name, T.StringType())) for name in (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "method", "page",
    "registration", "sessionId", "song", "status", "ts", "userAgent", "userId")])

# Fields of an event CSV file by position; the others are not loaded.
EVENT_CSV_FIELDS = {0: "artist", 2: "firstName", 3: "gender", 4: "itemInSession", 5: "lastName", 6: "length", 7: "level",
                    8: "location", 12: "sessionId", 13: "song", 16: "userId"}


def load_raw_log(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Stage the good lines of a raw log typed, and put the others into quarantine with their text.

    The log shipper writes each line as the file's name, the line number and the
    JSON text, with tabs between them, so that files of any size can be cut
    anywhere. Field names match whatever their case. The tables are
    ``outcome=staged`` and ``outcome=rejected`` below ``store``, each written in a
    pass of its own, since one pass would sort all rows by their outcome.
    Returned is one row per line, without the text.
    """
    part = F.split("value", "\t", 3)
    lines = spark.read.text(source).select(part[0].alias("file_name"), part[1].try_cast("long").alias("line_no"), part[2].alias("raw"))
    fields = F.from_json("raw", "map<string,string>")
    good = lines.where(fields.isNotNull()).withColumn("_m", lower_case_keys(fields))
    good.select("file_name", "line_no", *typed_fields("_m", EVENT_SCHEMA)).write.parquet(f"{store}/outcome=staged")
    lines.where(fields.isNull()).write.parquet(f"{store}/outcome=rejected")
    written = spark.read.schema(f"file_name string, line_no long, raw string, {_ddl()}, outcome string").parquet(store)
    return written.select("file_name", "line_no", "outcome", *EVENT_SCHEMA.names)


def _ddl() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)


def load_event_csv(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Load event CSV files by field position into a typed table, with each line's place in its file and in the whole load.

    Every file lies in a folder ``file_name=...`` and starts with a header line.
    Files follow each other in the byte order of their names. Empty fields are NULL.
    """
    lines = number_lines(spark.read.text(source), F.col("file_name")).where("line_no > 1").withColumn("line_no", F.col("line_no") - 1)
    files = lines.groupBy("file_name").agg(F.max("line_no").alias("lines"))
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    files = files.select("file_name", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    last = max(EVENT_CSV_FIELDS)
    fields = F.from_csv("line", ", ".join(f"_{i} string" for i in range(last + 1)), {"escape": '"', "maxCharsPerColumn": "-1"})
    types = {f.name: f.dataType for f in EVENT_SCHEMA.fields}
    lines.join(F.broadcast(files), "file_name").withColumn("_f", fields).select(
        "file_name", F.col("line_no").alias("line"), (F.col("before") + F.col("line_no")).alias("load_order"),
        *(F.nullif(F.col(f"_f._{i}"), F.lit("")).try_cast(types[n]).alias(n) for i, n in EVENT_CSV_FIELDS.items())).write.parquet(table)
    return spark.read.parquet(table)
