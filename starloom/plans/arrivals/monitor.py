"""Who is in the country: daily arrivals, departures, presence and overdue stays, and proof that a load is complete."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.arrivals import base as b
from starloom.plans.arrivals.reports import strict_date
from starloom.plans.arrivals.star import arrivals_warehouse_load
from starloom.session import run_dir, use_utc


def daily_stay_monitor(spark: SparkSession, data_dir: str, first_day: str = "2016-01-01", last_day: str = "2016-12-31") -> DataFrame:
    """Visitors arriving, departing, present and past their admitted-until date, per day and destination state.

    A stay adds one on its first day and takes one off on the day after its
    last, so its length does not matter. These changes are summed per state and day
    before a running total over all days of the range turns them into counts.
    """
    use_utc(spark)
    first, last = (F.lit(dt.date.fromisoformat(d)) for d in (first_day, last_day))
    stays = b.air_arrivals(b.read_arrivals(spark, data_dir)).select(
        b.address_to().alias("AddressTo"), b.arrival_date().alias("came"), b.departure_date().alias("left"),
        F.date_add(strict_date("dtaddto", "MMddyyyy"), 1).alias("due"))
    stays = stays.where("left is null or left >= came").withColumn("late", F.greatest("came", "due"))
    overdue = F.col("due").isNotNull() & (F.col("left").isNull() | (F.col("late") < F.col("left")))
    change = lambda day, arrived, departed, present, late: F.struct(
        day.alias("day"), *(F.lit(n).alias(c) for c, n in
                            (("arrived", arrived), ("departed", departed), ("present", present), ("overdue", late))))
    changes = stays.select("AddressTo", F.explode(F.array_compact(F.array(
        change(F.col("came"), 1, 0, 1, 0),
        F.when(F.col("left").isNotNull(), change(F.col("left"), 0, 1, -1, 0)),
        F.when(overdue, change(F.col("late"), 0, 0, 0, 1)),
        F.when(overdue & F.col("left").isNotNull(), change(F.col("left"), 0, 0, 0, -1))))).alias("c")).select("AddressTo", "c.*")
    inside = F.col("day") >= first
    sums = changes.where(F.col("day") <= last).groupBy("AddressTo", F.greatest("day", first).alias("day")).agg(
        F.sum(F.when(inside, F.col("arrived"))).alias("arrived"), F.sum(F.when(inside, F.col("departed"))).alias("departed"),
        F.sum("present").alias("present"), F.sum("overdue").alias("overdue"))
    grid = stays.select("AddressTo").distinct().select("AddressTo", F.explode(F.sequence(first, last)).alias("day"))
    so_far = Window.partitionBy("AddressTo").orderBy("day")
    return grid.join(sums, ["AddressTo", "day"], "left").select(
        "day", "AddressTo", F.coalesce("arrived", F.lit(0)).alias("arrived"), F.coalesce("departed", F.lit(0)).alias("departed"),
        *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("present", "overdue")))


DAILY_STAY_MONITOR_SQL = "WITH" + b.AIR_ARRIVALS_CTE + f""",
s AS (
  SELECT {b.SQL_ADDRESS_TO} AS AddressTo, {b.SQL_ARRIVAL_DATE} AS came, {b.SQL_DEPARTURE_DATE} AS gone,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted
  FROM air),
k AS (SELECT * FROM s WHERE gone IS NULL OR gone >= came),
g AS (
  SELECT CAST(d AS DATE) AS day, AddressTo
  FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY) r(d), (SELECT DISTINCT AddressTo FROM k))
SELECT g.day, g.AddressTo, count(*) FILTER (WHERE came = day) AS arrived, count(*) FILTER (WHERE gone = day) AS departed,
       count(*) FILTER (WHERE came <= day AND (gone IS NULL OR gone > day)) AS present,
       count(*) FILTER (WHERE came <= day AND (gone IS NULL OR gone > day) AND admitted < day) AS overdue
FROM g LEFT JOIN k ON k.AddressTo = g.AddressTo GROUP BY g.day, g.AddressTo
"""


class IncompleteLoad(Exception):
    """The fact does not hold the records that the raw table says it should."""


def arrival_outcomes(raw: DataFrame) -> DataFrame:
    """Every raw record with its year, month and ``outcome``: loaded, or the first reason for which it is left out."""
    copy = F.row_number().over(Window.partitionBy("_c0").orderBy("cicid")) > 1
    rows = raw.select("_c0", "cicid", "i94mode", "i94bir", b.arrival_date().alias("day")).withColumn("copy", copy)
    reason = (F.when(F.col("copy"), "repeated").when(F.coalesce(F.col("i94mode") != b.AIR_MODE, F.lit(True)), "not_air")
              .when(F.col("i94bir") < 0, "negative_age"))
    rows = rows.withColumn("reason", reason)
    latest = F.max(F.when(F.col("reason").isNull(), F.col("_c0"))).over(Window.partitionBy("cicid"))
    return rows.select(F.year("day").alias("year"), F.month("day").alias("month"), F.coalesce(
        "reason", F.when(F.col("_c0") < latest, "superseded").otherwise("loaded")).alias("outcome"))


def reconcile_arrivals(raw: DataFrame, fact: DataFrame, path: str) -> DataFrame:
    """Write how many raw records of each month had which outcome, then fail if the fact has another number than were loaded."""
    spark = raw.sparkSession
    counts = arrival_outcomes(raw).groupBy("year", "month", "outcome").agg(F.count("*").alias("records"))
    share = F.col("records") / F.sum("records").over(Window.partitionBy("year", "month"))
    counts.withColumn("share", share).write.parquet(path)
    report = spark.read.parquet(path)
    loaded = report.where("outcome = 'loaded'").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    stored = fact.count()
    if loaded != stored:
        raise IncompleteLoad(f"{loaded} records should be loaded, the fact has {stored}; see {path}")
    return report


def arrivals_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the arrivals star and account for every raw record: loaded, or left out and why."""
    use_utc(spark)
    fact = arrivals_warehouse_load(spark, data_dir)
    return reconcile_arrivals(b.read_arrivals(spark, data_dir), fact, run_dir(spark, "arrivals_reconciliation"))


ARRIVALS_LOAD_RECONCILIATION_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY _c0) AS n FROM arrival_records),
k AS (SELECT cicid, max(_c0) AS latest FROM r WHERE n = 1 AND i94mode = 1 AND coalesce(i94bir, 0) >= 0 GROUP BY cicid),
o AS (
  SELECT CAST(year({b.SQL_ARRIVAL_DATE}) AS INTEGER) AS year, CAST(month({b.SQL_ARRIVAL_DATE}) AS INTEGER) AS month,
         CASE WHEN n > 1 THEN 'repeated' WHEN i94mode IS NULL OR i94mode <> 1 THEN 'not_air' WHEN i94bir < 0 THEN 'negative_age'
              WHEN _c0 < latest THEN 'superseded' ELSE 'loaded' END AS outcome
  FROM r LEFT JOIN k USING (cicid))
SELECT year, month, outcome, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM o GROUP BY year, month, outcome
"""
