"""Data checks over arrival records and the arrivals star, and the co-located storage layout."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import quality as q
from starloom.plans.arrivals import base as b
from starloom.plans.arrivals import cleaning as c
from starloom.plans.arrivals import star as s
from starloom.plans.arrivals.reports import strict_date
from starloom.session import cut_lineage, run_dir, use_utc
from starloom.sources.sinks import layout_distributed

# Known figures of the April 2016 air-arrivals load, used as default expectations.
EXPECTED_INVALID_STAYS = 268
EXPECTED_FACT_ROWS = 2_994_504


def duplicate_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids that occur in more than one arrival record (identical repeats included), with counts."""
    use_utc(spark)
    return q.check_duplicates(b.read_arrivals(spark, data_dir), "cicid", "duplicates")


DUPLICATE_RECORD_IDS_SQL = """
SELECT cicid, count(*) AS duplicates FROM arrival_records WHERE cicid IS NOT NULL GROUP BY cicid HAVING count(*) > 1
"""


def missing_destination_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival records whose destination state code is NULL (repeats kept)."""
    use_utc(spark)
    return q.check_nulls(b.read_arrivals(spark, data_dir), "i94addr").select("_c0", "cicid")


MISSING_DESTINATION_ROWS_SQL = "SELECT _c0, cicid FROM arrival_records WHERE i94addr IS NULL"


def invalid_stay_count_check(spark: SparkSession, data_dir: str,
                             expected: int = EXPECTED_INVALID_STAYS) -> DataFrame:
    """Count cleaned arrivals that depart before they arrive and compare with ``expected``."""
    use_utc(spark)
    air = b.air_arrivals(b.read_arrivals(spark, data_dir))
    return q.check_rule(air, "arrival_after_departure", b.arrival_date() > b.departure_date(), expected)


INVALID_STAY_COUNT_CHECK_SQL = "WITH" + b.AIR_ARRIVALS_CTE + f"""
SELECT 'arrival_after_departure' AS rule, count(*) AS violations, CAST({EXPECTED_INVALID_STAYS} AS BIGINT) AS expected,
       count(*) = {EXPECTED_INVALID_STAYS} AS passed
FROM air WHERE {b.SQL_ARRIVAL_DATE} > {b.SQL_DEPARTURE_DATE}
"""


def fact_row_count_check(spark: SparkSession, data_dir: str, expected: int = EXPECTED_FACT_ROWS) -> DataFrame:
    """Check that the arrivals fact (one row per cleaned air arrival) holds ``expected`` rows."""
    use_utc(spark)
    air = b.air_arrivals(b.read_arrivals(spark, data_dir))
    return q.check_row_count(air, "arrivals_fact", expected)


FACT_ROW_COUNT_CHECK_SQL = f"""
SELECT 'arrivals_fact' AS table_name, count(DISTINCT cicid) AS row_count,
       CAST({EXPECTED_FACT_ROWS} AS BIGINT) AS expected, count(DISTINCT cicid) = {EXPECTED_FACT_ROWS} AS passed
FROM arrival_records WHERE i94mode = 1 AND coalesce(i94bir, 0) >= 0
"""


def arrival_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in double columns) of every arrival record column, in one pass."""
    use_utc(spark)
    return q.profile_nulls(b.read_arrivals(spark, data_dir))


_ARRIVAL_DOUBLES = ["_c0", "cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate", "i94bir",
                    "i94visa", "count", "biryear", "admnum"]
_ARRIVAL_TEXTS = ["i94port", "i94addr", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag",
                  "dtaddto", "gender", "insnum", "airline", "fltno", "visatype"]

ARRIVAL_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    [f"SELECT '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL OR isnan({col})) AS missing "
     f"FROM arrival_records" for col in _ARRIVAL_DOUBLES]
    + [f"SELECT '{col}', count(*) FILTER (WHERE {col} IS NULL) FROM arrival_records" for col in _ARRIVAL_TEXTS]) + "\n"


def arrival_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival date values that a date column would reject, one row per (record, column)."""
    use_utc(spark)
    raw = b.read_arrivals(spark, data_dir)
    dates = [("dtadfile", "yyyyMMdd"), ("dtaddto", "MMddyyyy")]
    values = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value"), strict_date(col, pattern).alias("date"))
        for col, pattern in dates]))
    return raw.select(F.col("_c0").alias("record"), values.alias("v")).where("v.value IS NOT NULL AND v.date IS NULL").select(
        F.lit("arrival_records").alias("table_name"), "record", "v.column_name", "v.value",
        F.lit("not a date").alias("reason")).distinct()


ARRIVAL_LOAD_ERRORS_SQL = """
SELECT DISTINCT 'arrival_records' AS table_name, _c0 AS record, 'dtadfile' AS column_name, dtadfile AS value,
       'not a date' AS reason
FROM arrival_records
WHERE dtadfile IS NOT NULL
  AND NOT (regexp_full_match(dtadfile, '[0-9]{8}') AND try_strptime(dtadfile, '%Y%m%d') IS NOT NULL)
UNION
SELECT DISTINCT 'arrival_records', _c0, 'dtaddto', dtaddto, 'not a date'
FROM arrival_records
WHERE dtaddto IS NOT NULL
  AND NOT (regexp_full_match(dtaddto, '[0-9]{8}') AND try_strptime(dtaddto, '%m%d%Y') IS NOT NULL)
"""


def star_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All checks of the arrivals star, one aggregation per table."""
    state = tables["state"]
    known = state.select(F.col("AddressTo").alias("_state")).distinct()
    fact = tables["fact"].select("AddressTo").join(known, F.col("AddressTo") == F.col("_state"), "left")
    return q.quality_report([
        q.TableChecks("fact", fact, counts={"orphan_state": F.col("AddressTo").isNotNull() & F.col("_state").isNull()}),
        q.TableChecks("state", state, counts={"null_key": F.col("AddressTo").isNull()}),
        q.TableChecks("tourist", tables["tourist"], duplicate_keys=["Tourist_id"]),
        q.TableChecks("airport", tables["airport"]),
        q.TableChecks("arrival_date", tables["arrival_date"], duplicate_keys=["arrivedate_id"]),
    ])


def load_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every check over the arrivals star, write the report, and raise if any check failed."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "arrivals_quality")
    c.write_clean_tables(spark, data_dir, f"{out}/clean")
    tables = s.build_star(spark, f"{out}/clean", f"{out}/star", check_keys=False)
    star_report(tables).write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    q.enforce(report)
    return report


LOAD_QUALITY_REPORT_SQL = "WITH" + b.AIR_ARRIVALS_CTE + f""",
keys AS (SELECT DISTINCT {b.SQL_ADDRESS_TO} AS a FROM air),
dates AS (SELECT {b.SQL_ARRIVAL_DATE} AS d FROM air GROUP BY 1)
SELECT 'fact' AS table_name, 'not_empty' AS check_name, CAST(count(*) = 0 AS BIGINT) AS failures,
       count(*) > 0 AS passed FROM air
UNION ALL SELECT 'state', 'not_empty', CAST(count(*) = 0 AS BIGINT), count(*) > 0 FROM keys
UNION ALL SELECT 'state', 'null_key', count(*) FILTER (WHERE a IS NULL), count(*) FILTER (WHERE a IS NULL) = 0 FROM keys
UNION ALL SELECT 'tourist', 'not_empty', CAST(count(*) = 0 AS BIGINT), count(*) > 0 FROM air
UNION ALL SELECT 'tourist', 'unique_key', count(*), count(*) = 0 FROM (
  SELECT cicid FROM air GROUP BY cicid HAVING count(*) > 1)
UNION ALL SELECT 'airport', 'not_empty', CAST(count(*) = 0 AS BIGINT), count(*) > 0 FROM air
UNION ALL SELECT 'arrival_date', 'not_empty', CAST(count(*) = 0 AS BIGINT), count(*) > 0 FROM dates
UNION ALL SELECT 'arrival_date', 'unique_key', count(*), count(*) = 0 FROM (
  SELECT strftime(d, '%Y-%m-%d') AS k FROM dates GROUP BY k HAVING count(*) > 1)
UNION ALL SELECT 'fact', 'orphan_state', count(*), count(*) = 0 FROM air
  WHERE {b.SQL_ADDRESS_TO} NOT IN (SELECT a FROM keys)
"""


def foreign_key_row(fact: DataFrame, key: str, name: str, dimension: DataFrame, bare: Column) -> DataFrame:
    """One row on a fact key: NULL keys, keys that the dimension lacks, and rows whose dimension row has no data.

    The fact is counted per key before it meets the dimension, so a key that
    many rows share costs one row in the join. ``bare`` marks dimension rows
    without looked-up data.
    """
    used = fact.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    known = dimension.groupBy(F.col(key).alias("_known")).agg(F.bool_or(F.coalesce(bare, F.lit(False))).alias("_bare"))
    orphan = F.col("_key").isNotNull() & F.col("_known").isNull()
    rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("_n"))), F.lit(0)).cast("long")
    return used.join(known, F.col("_key") == F.col("_known"), "left").agg(
        rows(F.lit(True)).alias("fact_rows"), rows(F.col("_key").isNull()).alias("null_rows"),
        rows(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"), rows(F.col("_bare")).alias("bare_rows"),
    ).select(F.lit(key).alias("column_name"), F.lit(name).alias("dimension"), "*",
             ((F.col("null_rows") == 0) & (F.col("orphan_rows") == 0)).alias("passed"))


def arrivals_foreign_key_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the arrivals star and check each of the four keys that tie its fact to a dimension; never raises on a failed key."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "arrivals_foreign_keys")
    c.write_clean_tables(spark, data_dir, f"{out}/clean")
    tables = s.build_star(spark, f"{out}/clean", f"{out}/star", check_keys=False)
    keys = [
        ("Tourist_id", "tourist", F.col("citizenship") == "No record"),
        ("arrivedate_id", "arrival_date", F.col("AverageTemperature").isNull()),
        ("AddressTo", "state", F.col("StateCode").isNull()),
        ("portOfEntryCity", "airport", F.col("airport_code").isNull()),
    ]
    return reduce(DataFrame.unionByName,
                  [foreign_key_row(tables["fact"], key, name, tables[name], bare) for key, name, bare in keys])


ARRIVALS_FOREIGN_KEY_REPORT_SQL = f"""
WITH fact AS ({s.ARRIVALS_FACT_SQL}), tourist AS ({s.TOURIST_DIMENSION_SQL}), state AS ({s.STATE_DIMENSION_SQL}),
arrival_date AS ({s.ARRIVAL_DATE_DIMENSION_SQL}), airport AS ({s.AIRPORT_DIMENSION_SQL}),
refs AS (
  SELECT 'Tourist_id' AS column_name, 'tourist' AS dimension, CAST(f.Tourist_id AS VARCHAR) AS k,
         d.Tourist_id IS NOT NULL AS known, d.citizenship = 'No record' AS bare
  FROM fact f LEFT JOIN tourist d USING (Tourist_id)
  UNION ALL
  SELECT 'arrivedate_id', 'arrival_date', f.arrivedate_id, d.arrivedate_id IS NOT NULL, d.AverageTemperature IS NULL
  FROM fact f LEFT JOIN arrival_date d USING (arrivedate_id)
  UNION ALL
  SELECT 'AddressTo', 'state', f.AddressTo, d.AddressTo IS NOT NULL, d.StateCode IS NULL
  FROM fact f LEFT JOIN state d USING (AddressTo)
  UNION ALL
  SELECT 'portOfEntryCity', 'airport', f.portOfEntryCity, d.portOfEntryCity IS NOT NULL, d.airport_code IS NULL
  FROM fact f LEFT JOIN airport d USING (portOfEntryCity))
SELECT column_name, dimension, count(*) AS fact_rows, count(*) FILTER (WHERE k IS NULL) AS null_rows,
       count(*) FILTER (WHERE k IS NOT NULL AND NOT known) AS orphan_rows,
       count(DISTINCT k) FILTER (WHERE NOT known) AS orphan_keys, count(*) FILTER (WHERE known AND bare) AS bare_rows,
       count(*) FILTER (WHERE NOT known) = 0 AS passed
FROM refs GROUP BY column_name, dimension
"""


def arrivals_colocated_layout(spark: SparkSession, data_dir: str, buckets: int | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Store fact and tourist tables bucketed on Tourist_id and join them without a shuffle.

    Both tables get the same number of buckets, by default the session's
    shuffle partitions; the fact's buckets are sorted by arrival date for range
    skipping. The pair is joined by sort-merge over the co-located buckets
    (neither side is broadcast, since both grow with the data). The keys of the
    date, state and airport dimensions are stored too; Spark sends each to
    every task while its size is below the broadcast threshold. Returns one row
    per cleaned arrival.
    """
    use_utc(spark)
    out = out_dir or run_dir(spark, "arrivals_layout")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    arrivals = cut_lineage(c.clean_arrival_rows(b.read_arrivals(spark, data_dir), b.read_codes(spark, data_dir)))
    suffix = uuid.uuid4().hex[:12]
    fact_name, tourist_name = f"arrivals_fact_{suffix}", f"arrivals_tourist_{suffix}"
    layout_distributed(s.arrivals_fact(arrivals), fact_name, "Tourist_id", "arrivedate_id", buckets, f"{out}/fact")
    layout_distributed(s.tourist_dim(arrivals), tourist_name, "Tourist_id", None, buckets, f"{out}/tourist")
    joined = spark.table(fact_name).hint("merge").join(spark.table(tourist_name), "Tourist_id")
    for name, key in (("arrival_date", "arrivedate_id"), ("state", "AddressTo"), ("airport", "portOfEntryCity")):
        spark.table(fact_name).select(key).distinct().write.mode("overwrite").parquet(f"{out}/{name}")
        joined = joined.join(spark.read.parquet(f"{out}/{name}"), key, "left")
    return joined.select("Tourist_id", "arrivedate_id", "departdate", "gender", "Visa", "age")


ARRIVALS_COLOCATED_LAYOUT_SQL = "WITH" + b.AIR_ARRIVALS_CTE + "," + b.numeric_book_cte("visa") + f"""
SELECT CAST(a.cicid AS BIGINT) AS Tourist_id, strftime({b.SQL_ARRIVAL_DATE}, '%Y-%m-%d') AS arrivedate_id,
       {b.SQL_DEPARTURE_DATE} AS departdate, coalesce(a.gender, 'Nil') AS gender,
       coalesce(v.label, 'No record') AS Visa, CAST(trunc(coalesce(a.i94bir, 0)) AS INTEGER) AS age
FROM air a LEFT JOIN visa_book v ON v.code = a.i94visa
"""
