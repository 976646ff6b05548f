"""Arrival reports: stays in a month, invalid and overstayed stays, decoded records, port and state rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import date_key
from starloom.operators.cleaning import label_case
from starloom.operators.relational import top_k
from starloom.plans.arrivals import base as b
from starloom.plans.arrivals import cleaning as c
from starloom.session import use_utc

DATE8 = r"^[0-9]{8}$"


def _air(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return b.air_arrivals(b.read_arrivals(spark, data_dir))


def strict_date(col: str, pattern: str):
    """Exactly eight digits forming a valid date in ``pattern``; NULL otherwise."""
    parsed = F.try_to_timestamp(F.col(col), F.lit(pattern)).cast("date")
    return F.when(F.col(col).rlike(DATE8), parsed)


# ---------------------------------------------------------------- stays in a month

def _stays_in_month(air: DataFrame, year: int, month: int) -> DataFrame:
    arrival, departure = b.arrival_date(), b.departure_date()
    return air.where((F.year(arrival) == year) & (F.month(arrival) == month) & (arrival < departure))


def arrivals_in_month(spark: SparkSession, data_dir: str, year: int = 2016, month: int = 4, k: int = 10) -> DataFrame:
    """The k smallest tourist ids arriving in a month and departing after the arrival day, with flags."""
    rows = _stays_in_month(_air(spark, data_dir), year, month).select(*b.stay_columns(), *b.arrival_flags())
    return top_k(rows, [F.asc("Tourist_id")], k)


_STAYS_SQL = "WITH" + b.AIR_ARRIVALS_CTE + f""",
stays AS (
  SELECT CAST(cicid AS BIGINT) AS Tourist_id, {b.SQL_ARRIVAL_DATE} AS arrival, {b.SQL_DEPARTURE_DATE} AS departdate,
         coalesce(entdepa, 'Nil') AS arrivalFlag, coalesce(entdepd, 'Nil') AS departureFlag,
         coalesce(entdepu, 'Nil') AS updateFlag, coalesce(matflag, 'Nil') AS matchFlag
  FROM air)
SELECT Tourist_id, strftime(arrival, '%Y-%m-%d') AS arrivedate_id, departdate, arrivalFlag, departureFlag,
       updateFlag, matchFlag
FROM stays
WHERE year(arrival) = 2016 AND month(arrival) = 4 AND arrival < departdate"""

ARRIVALS_IN_MONTH_SQL = _STAYS_SQL + "\nORDER BY Tourist_id LIMIT 10\n"


def arrivals_with_update(spark: SparkSession, data_dir: str, year: int = 2016, month: int = 4,
                         k: int = 10) -> DataFrame:
    """As arrivals_in_month, keeping only records that carry an update flag."""
    rows = _stays_in_month(_air(spark, data_dir), year, month).select(*b.stay_columns(), *b.arrival_flags())
    return top_k(rows.where(F.col("updateFlag") != "Nil"), [F.asc("Tourist_id")], k)


ARRIVALS_WITH_UPDATE_SQL = _STAYS_SQL + " AND updateFlag <> 'Nil'\nORDER BY Tourist_id LIMIT 10\n"


def invalid_stays(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The first k arrivals (by arrival then departure date) that depart before they arrive, labelled."""
    air = _air(spark, data_dir)
    arrival, departure = b.arrival_date(), b.departure_date()
    rows = air.select(date_key(arrival).alias("arrivedate_id"), departure.alias("departdate"),
                      label_case(arrival > departure, "invalid", "valid").alias("invalid_records"))
    return top_k(rows.where(F.col("invalid_records") == "invalid"), [F.asc("arrivedate_id"), F.asc("departdate")], k)


INVALID_STAYS_SQL = "WITH" + b.AIR_ARRIVALS_CTE + f"""
SELECT strftime({b.SQL_ARRIVAL_DATE}, '%Y-%m-%d') AS arrivedate_id, {b.SQL_DEPARTURE_DATE} AS departdate,
       'invalid' AS invalid_records
FROM air WHERE {b.SQL_ARRIVAL_DATE} > {b.SQL_DEPARTURE_DATE}
ORDER BY arrivedate_id, departdate LIMIT 20
"""


def overstays(spark: SparkSession, data_dir: str, as_of: str = "2017-06-30") -> DataFrame:
    """Arrivals whose stay (to departure, or to ``as_of`` when still present) runs past the admitted-until date."""
    air = _air(spark, data_dir)
    admitted = strict_date("dtaddto", "MMddyyyy")
    departure = b.departure_date()
    end = F.coalesce(departure, F.lit(dt.date.fromisoformat(as_of)))
    rows = air.select(F.col("cicid").try_cast("long").alias("cicid"), b.arrival_date().alias("arrival_date"),
                      admitted.alias("admitted_until"), departure.alias("departure_date"), end.alias("_end"))
    over = rows.where(F.col("admitted_until").isNotNull() & (F.col("_end") > F.col("admitted_until")))
    return over.select("cicid", "arrival_date", "admitted_until", "departure_date",
                       F.datediff("_end", "admitted_until").alias("days_over"))


OVERSTAYS_SQL = "WITH" + b.AIR_ARRIVALS_CTE + f""",
s AS (
  SELECT CAST(cicid AS BIGINT) AS cicid, {b.SQL_ARRIVAL_DATE} AS arrival_date,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END
           AS admitted_until,
         {b.SQL_DEPARTURE_DATE} AS departure_date
  FROM air)
SELECT cicid, arrival_date, admitted_until, departure_date,
       CAST(datediff('day', admitted_until, coalesce(departure_date, DATE '2017-06-30')) AS INTEGER) AS days_over
FROM s
WHERE admitted_until IS NOT NULL AND coalesce(departure_date, DATE '2017-06-30') > admitted_until
"""


# ---------------------------------------------------------------- decoded records and rates

def decode_arrival_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arrival record (repeats kept) with its country, visa, mode and port codes replaced by labels."""
    use_utc(spark)
    raw = b.read_arrivals(spark, data_dir)
    books = b.Codebooks(b.read_codes(spark, data_dir))
    rows = raw.select("_c0", "cicid", "i94cit", "i94res", "i94visa", "i94mode", "i94port")
    rows = b.decode(rows, "i94cit", books["country"], "citizenship")
    rows = b.decode(rows, "i94res", books["country"], "resident")
    rows = b.decode(rows, "i94visa", books["visa"], "visa")
    rows = b.decode(rows, "i94mode", books["mode"], "mode")
    rows = b.decode(rows, "i94port", books["port"], "port")
    return rows.select("_c0", "cicid", "citizenship", "resident", "visa", "mode", "port")


DECODE_ARRIVAL_CODES_SQL = "WITH" + b.numeric_book_cte("country") + "," + b.numeric_book_cte("visa") + "," + \
    b.numeric_book_cte("mode") + "," + b.PORT_LABELS_CTE + """
SELECT r._c0, r.cicid, coalesce(ci.label, 'No record') AS citizenship, coalesce(re.label, 'No record') AS resident,
       coalesce(v.label, 'No record') AS visa, coalesce(m.label, 'No record') AS mode,
       coalesce(p.label, 'No record') AS port
FROM arrival_records r
LEFT JOIN country_book ci ON ci.code = r.i94cit
LEFT JOIN country_book re ON re.code = r.i94res
LEFT JOIN visa_book v ON v.code = r.i94visa
LEFT JOIN mode_book m ON m.code = r.i94mode
LEFT JOIN ports p ON p.code = r.i94port
"""


def approx_stay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per visa category: exact number of stays and approximate median and 90th percentile of stay days.

    The percentile sketch keeps the rank error under 1 / ``accuracy`` of the
    group's stays and merges across tasks, so a large category never gathers
    its stays in one place.
    """
    air = _air(spark, data_dir)
    books = b.Codebooks(b.read_codes(spark, data_dir))
    rows = b.decode(air, "i94visa", books["visa"], "visa")
    stays = rows.where(F.col("depdate").isNotNull() & (F.col("depdate") != 0) & (F.col("depdate") >= F.col("arrdate")))
    stays = stays.select("visa", F.datediff(b.departure_date(), b.arrival_date()).cast("double").alias("stay_days"))
    q = F.percentile_approx("stay_days", [0.5, 0.9], accuracy)
    return stays.groupBy("visa").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q")).select(
        "visa", "stays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def arrivals_by_port_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air arrivals per port city and arrival month: count, distinct citizenships and mean reported age."""
    air = _air(spark, data_dir)
    rows = b.with_port_city(air, b.Codebooks(b.read_codes(spark, data_dir)), "port_city")
    arrival = b.arrival_date()
    return rows.groupBy("port_city", F.year(arrival).alias("year"), F.month(arrival).alias("month")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("i94cit").alias("citizenships"),
        F.avg("i94bir").alias("mean_age"))


ARRIVALS_BY_PORT_MONTH_SQL = "WITH" + b.AIR_ARRIVALS_CTE + "," + b.PORT_LABELS_CTE + f"""
SELECT {b.SQL_PORT_CITY} AS port_city, CAST(year({b.SQL_ARRIVAL_DATE}) AS INTEGER) AS year,
       CAST(month({b.SQL_ARRIVAL_DATE}) AS INTEGER) AS month, count(*) AS arrivals,
       count(DISTINCT a.i94cit) AS citizenships, avg(a.i94bir) AS mean_age
FROM air a LEFT JOIN ports p ON p.code = a.i94port
GROUP BY 1, 2, 3
"""


def state_arrival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly air arrivals per destination state, per 100,000 of the state's population."""
    air = _air(spark, data_dir)
    states = c.clean_demographic_rows(c.read_demographics(spark, data_dir))
    addr = F.trim(F.get(F.split("i94addr", " "), 0)).alias("_addr")
    counts = air.groupBy(addr, F.month(b.arrival_date()).alias("month")).agg(
        F.count(F.lit(1)).alias("arrivals"))
    joined = counts.join(states, counts["_addr"] == states["StateCode"])
    pop = F.col("TotalPopulation")
    return joined.select(F.col("StateCode").alias("state_code"), "month", "arrivals",
                         pop.alias("population"),
                         F.when(pop.isNotNull() & (pop != 0), F.col("arrivals") * 100000.0 / pop).alias("per_100k"))


STATE_ARRIVAL_RATES_SQL = "WITH" + b.AIR_ARRIVALS_CTE + "," + c.CLEAN_DEMOGRAPHICS_CTE + f""",
counts AS (
  SELECT trim(split_part(i94addr, ' ', 1)) AS addr, CAST(month({b.SQL_ARRIVAL_DATE}) AS INTEGER) AS month,
         count(*) AS arrivals
  FROM air GROUP BY 1, 2)
SELECT s.StateCode AS state_code, c.month, c.arrivals, s.TotalPopulation AS population,
       CASE WHEN s.TotalPopulation <> 0 THEN c.arrivals * 100000.0 / s.TotalPopulation END AS per_100k
FROM counts c JOIN states s ON s.StateCode = c.addr
"""
