"""Raw log housekeeping: file manifest, period staging, per-day rewrite and width checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.music import model as m
from starloom.session import cut_lineage, run_dir, use_utc
from starloom.sources.files import check_format
from starloom.sources.sinks import read_if_there, replace_partitioned
from starloom.sources.tables import table_path

# Declared widths of the log staging table's text columns, in UTF-8 bytes.
STAGING_WIDTHS = {"auth": 20, "gender": 2, "level": 10, "location": 50, "method": 10, "page": 20}

LINES_TOGETHER = 50_000


def file_date(c: str = "file_name"):
    """The date written in a log file name (``yyyy-MM-dd`` before ``-events``)."""
    return F.to_date(F.regexp_extract(F.col(c), r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")


def log_file_manifest(spark: SparkSession, data_dir: str, prefix: str = "log_data/") -> DataFrame:
    """Log files under a prefix with their date, distinct lines, rows (deliveries × lines) and late lines."""
    use_utc(spark)
    log = m.read_log(spark, data_dir).where(m.in_folder(prefix))
    fdate = file_date()
    late = F.to_date(F.timestamp_millis("ts")) < fdate
    # One row a line first, so that no distinct count has to multiply the log before the shuffle.
    lines = log.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("n"), F.bool_or(late).alias("late"))
    return lines.groupBy("file_name").agg(
        F.first(fdate).alias("file_date"),
        F.count("line_no").alias("lines"),
        F.sum("n").alias("rows"),
        F.count_if(F.col("late") & F.col("line_no").isNotNull()).alias("late_rows"),
    )


LOG_FILE_MANIFEST_SQL = """
SELECT file_name, CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE) AS file_date,
       count(DISTINCT line_no) AS lines, count(*) AS rows,
       count(DISTINCT CASE WHEN CAST(make_timestamp(ts * 1000) AS DATE)
                                < CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE)
                           THEN line_no END) AS late_rows
FROM play_log WHERE starts_with(file_name, 'log_data/')
GROUP BY file_name
"""


def stage_period(spark: SparkSession, source: str, fmt: str, prefix: str, staging_path: str,
                 schema: str | None = None) -> DataFrame:
    """Empty the staging table, then load the rows of one period's files into it, typed.

    The format is checked before anything is emptied. ``source`` is a table
    path; rows whose ``file_name`` starts with ``prefix`` are the period.
    """
    check_format(fmt)
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    rows = reader.load(source).where(F.col("file_name").startswith(prefix))
    rows.write.mode("overwrite").parquet(staging_path)
    return spark.read.parquet(staging_path)


def log_period_stage(spark: SparkSession, data_dir: str, year: int = 2018, month: int = 12,
                     staging_path: str | None = None) -> DataFrame:
    """Replace the log staging table with one month of log files (by file name, not by ts)."""
    use_utc(spark)
    path = staging_path or run_dir(spark, "staging_events")
    return stage_period(spark, table_path(data_dir, m.LOG_TABLE), "parquet", m.month_prefix(year, month), path)


LOG_PERIOD_STAGE_SQL = "SELECT * FROM play_log WHERE starts_with(file_name, 'log_data/2018/12/')"


def log_dedup_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the raw log once per line, partitioned by the UTC day of the event.

    Rows repeated by a second delivery collapse; late rows land under their
    own event day. Days already stored below ``out_dir`` keep their lines: a run
    replaces only the days that it has lines of, with old and new lines merged.
    """
    use_utc(spark)
    out = out_dir or run_dir(spark, "log_by_day")
    log = m.read_log(spark, data_dir)
    # Neighbouring lines are of few days, so each task writes few files and the rows needn't be moved again by day.
    rows = m.unique_lines(log, LINES_TOGETHER).withColumn("event_date", F.to_date(F.timestamp_millis("ts")))
    stored = read_if_there(spark, out)
    if stored is not None:
        touched = stored.join(rows.select("event_date").distinct(), "event_date", "left_semi")
        rows = cut_lineage(m.unique_lines(rows.unionByName(touched)))  # written aside, as it reads what it replaces
    back = replace_partitioned(rows, out, ["event_date"], dynamic=True, gather=stored is not None)
    cols = ["file_name", "line_no", "event_date"] + [c for c in log.columns if c not in ("file_name", "line_no")]
    return back.select(*[F.col(c).cast("date").alias(c) if c == "event_date" else F.col(c) for c in cols])


LOG_DEDUP_BY_DAY_SQL = """
SELECT file_name, line_no, CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, artist, auth, firstName, gender,
       itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts,
       userAgent, userId
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM play_log)
"""


def log_width_check(spark: SparkSession, data_dir: str, widths: dict[str, int] | None = None) -> DataFrame:
    """Per declared text column: its width, the longest value (bytes) and the values over it, in one pass."""
    use_utc(spark)
    widths = widths or STAGING_WIDTHS
    rows = m.unique_lines(m.read_log(spark, data_dir))
    aggs = []
    for c, w in widths.items():
        size = F.octet_length(F.col(c))
        aggs += [F.max(size).alias(f"{c}__longest"), F.count_if(size > w).alias(f"{c}__violations")]
    one = rows.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("max_bytes"),
                 F.col(f"{c}__longest").cast("int").alias("longest"),
                 F.col(f"{c}__violations").cast("long").alias("violations"))
        for c, w in widths.items()]))
    return one.select(stacked.alias("r")).select("r.*")


LOG_WIDTH_CHECK_SQL = """
WITH r AS (SELECT DISTINCT ON (file_name, line_no) * FROM play_log)
SELECT 'auth' AS column_name, 20 AS max_bytes, max(octet_length(encode(auth))) AS longest,
       count(*) FILTER (WHERE octet_length(encode(auth)) > 20) AS violations FROM r
UNION ALL SELECT 'gender', 2, max(octet_length(encode(gender))),
  count(*) FILTER (WHERE octet_length(encode(gender)) > 2) FROM r
UNION ALL SELECT 'level', 10, max(octet_length(encode(level))),
  count(*) FILTER (WHERE octet_length(encode(level)) > 10) FROM r
UNION ALL SELECT 'location', 50, max(octet_length(encode(location))),
  count(*) FILTER (WHERE octet_length(encode(location)) > 50) FROM r
UNION ALL SELECT 'method', 10, max(octet_length(encode(method))),
  count(*) FILTER (WHERE octet_length(encode(method)) > 10) FROM r
UNION ALL SELECT 'page', 20, max(octet_length(encode(page))),
  count(*) FILTER (WHERE octet_length(encode(page)) > 20) FROM r
"""


def late_rows_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day (the date in the file name): lines delivered, lines whose event day is earlier, and
    the largest delay in days.

    Sizes how much lateness a stream of these files must allow.
    """
    use_utc(spark)
    rows = m.unique_lines(m.read_log(spark, data_dir))
    delivered = file_date()
    delay = F.datediff(delivered, F.to_date(F.timestamp_millis("ts")))
    return rows.groupBy(delivered.alias("file_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 0).alias("late_rows"),
        F.max(F.when(delay > 0, delay)).alias("max_days_late"))


LATE_ROWS_BY_DELIVERY_SQL = """
WITH r AS (
  SELECT *, CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE) AS file_date,
         CAST(make_timestamp(ts * 1000) AS DATE) AS event_date
  FROM (SELECT DISTINCT ON (file_name, line_no) * FROM play_log))
SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE event_date < file_date) AS late_rows,
       CAST(max(datediff('day', event_date, file_date)) FILTER (WHERE event_date < file_date) AS INTEGER)
         AS max_days_late
FROM r GROUP BY file_date
"""
