"""The arrivals star schema: state, tourist, airport and arrival-date dimensions around one fact.

Builders take the cleaned tables (as written by the cleaning jobs, or built
in the same plan) and return DataFrames. Dimensions with growing keys are
made distinct before they meet their attributes, so each join reads one row
per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import calendar_parts, date_key
from starloom.operators.keys import key_sequence, key_unique
from starloom.plans.arrivals import base as b
from starloom.plans.arrivals import cleaning as c
from starloom.session import run_dir, use_utc
from starloom.sources.tables import read_table

FACT_COLUMNS = ["arrive_id", "Tourist_id", "arrivedate_id", "AddressTo", "portOfEntryCity", "departdate",
                "arrivalFlag", "departureFlag", "updateFlag", "matchFlag", "admittedDate"]


def state_dim(arrivals: DataFrame, states: DataFrame) -> DataFrame:
    """Every destination code seen in arrivals, with that state's demographics or NULLs."""
    keys = arrivals.select(F.col("address_to").alias("AddressTo")).distinct()
    return keys.join(states, keys["AddressTo"] == states["StateCode"], "left").select(
        "AddressTo", "StateCode", "State", "MedianAge", "MalePopulation", "FemalePopulation", "TotalPopulation",
        "NumberOfVeterans", "ForeignBorn", "AverageHouseholdSize")


def tourist_dim(arrivals: DataFrame) -> DataFrame:
    """One row per cleaned arrival describing the traveller, visa and flight."""
    return arrivals.select(
        F.col("cicid").alias("Tourist_id"), "gender", F.col("birth_year").alias("birthyear"), "citizenship",
        "resident", "age", F.col("occupation"), F.col("visa").alias("Visa"), "visatype", "visapost",
        F.col("flight_number").alias("flight_no"), "airline", F.col("ins_number").alias("issuanceNum"),
        F.col("admission_number").alias("admissionNum"))


def airport_dim(arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """Every port-of-entry city seen in arrivals, with its airport (or NULLs) and a dense key in city order."""
    keys = arrivals.select(F.col("port_city").alias("portOfEntryCity")).distinct()
    ap = airports.select(F.col("city").alias("_city"), F.col("ident").alias("airport_code"), "gps_code",
                         "iata_code", "local_code", "name", "type", "iso_country", "municipality",
                         F.col("iso_region_state").alias("statecode"), F.col("elevation_ft").alias("ElevationFt"))
    joined = keys.join(ap, keys["portOfEntryCity"] == ap["_city"], "left").drop("_city")
    return key_sequence(joined, [F.col("portOfEntryCity")], key="airport_id")


def arrival_date_dim(arrivals: DataFrame, temperatures: DataFrame) -> DataFrame:
    """One row per arrival date: text key, calendar parts (weekday 0 = Sunday) and mean home temperature."""
    dates = arrivals.select(F.col("arrival_date").alias("_d")).distinct()
    temps = temperatures.groupBy(F.col("dt").alias("_t")).agg(
        F.avg("AverageTemperature").alias("AverageTemperature"),
        F.avg("AverageTemperatureUncertainty").alias("AverageTemperatureUncertainty"))
    joined = dates.join(temps, dates["_d"] == temps["_t"], "left")
    parts = calendar_parts("_d", first_day="sunday", with_hour=False)
    return joined.select(date_key("_d").alias("arrivedate_id"), parts["year"].alias("year"),
                         parts["month"].alias("month"), parts["day"].alias("day"),
                         parts["weekday"].alias("weekday"), parts["week"].alias("week"),
                         "AverageTemperature", "AverageTemperatureUncertainty")


def arrivals_fact(arrivals: DataFrame) -> DataFrame:
    """One row per cleaned arrival with its dimension keys, flags and a unique key with gaps."""
    rows = arrivals.select(
        F.col("cicid").alias("Tourist_id"), date_key("arrival_date").alias("arrivedate_id"),
        F.col("address_to").alias("AddressTo"), F.col("port_city").alias("portOfEntryCity"),
        F.col("departure_date").alias("departdate"), F.col("arrival_flag").alias("arrivalFlag"),
        F.col("departure_flag").alias("departureFlag"), F.col("update_flag").alias("updateFlag"),
        F.col("match_flag").alias("matchFlag"), F.col("admitted_until").alias("admittedDate"))
    return key_unique(rows, "arrive_id").select(*FACT_COLUMNS)


# ---------------------------------------------------------------- queries over the raw tables

def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return c.clean_arrival_rows(b.read_arrivals(spark, data_dir), b.read_codes(spark, data_dir))


def state_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """State dimension from the arrivals and the city demographics."""
    arrivals = _clean(spark, data_dir)
    states = c.clean_demographic_rows(c.read_demographics(spark, data_dir))
    return state_dim(arrivals, states)


STATE_DIMENSION_SQL = "WITH" + b.AIR_ARRIVALS_CTE + "," + c.CLEAN_DEMOGRAPHICS_CTE + f""",
keys AS (SELECT DISTINCT {b.SQL_ADDRESS_TO} AS AddressTo FROM air)
SELECT k.AddressTo, s.StateCode, s.State, s.MedianAge, s.MalePopulation, s.FemalePopulation, s.TotalPopulation,
       s.NumberOfVeterans, s.ForeignBorn, s.AverageHouseholdSize
FROM keys k LEFT JOIN states s ON s.StateCode = k.AddressTo
"""


def tourist_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tourist dimension: one row per cleaned air arrival."""
    return tourist_dim(_clean(spark, data_dir))


TOURIST_DIMENSION_SQL = "WITH" + b.AIR_ARRIVALS_CTE + "," + b.numeric_book_cte("country") + "," + \
    b.numeric_book_cte("visa") + """
SELECT CAST(a.cicid AS BIGINT) AS Tourist_id, coalesce(a.gender, 'Nil') AS gender,
       CAST(trunc(coalesce(a.biryear, 0)) AS INTEGER) AS birthyear, coalesce(ci.label, 'No record') AS citizenship,
       coalesce(re.label, 'No record') AS resident, CAST(trunc(coalesce(a.i94bir, 0)) AS INTEGER) AS age,
       coalesce(a.occup, 'Nil') AS occupation, coalesce(v.label, 'No record') AS Visa,
       coalesce(a.visatype, 'Nil') AS visatype, coalesce(a.visapost, 'Nil') AS visapost,
       coalesce(a.fltno, 'Nil') AS flight_no, coalesce(a.airline, 'Nil') AS airline,
       coalesce(a.insnum, 'Nil') AS issuanceNum, CAST(trunc(a.admnum) AS BIGINT) AS admissionNum
FROM air a
LEFT JOIN country_book ci ON ci.code = a.i94cit
LEFT JOIN country_book re ON re.code = a.i94res
LEFT JOIN visa_book v ON v.code = a.i94visa
"""


def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport dimension: one row per port-of-entry city seen in arrivals."""
    arrivals = _clean(spark, data_dir)
    airports = c.clean_airport_rows(c.read_airports(spark, data_dir))
    return airport_dim(arrivals, airports).select(
        "airport_id", "portOfEntryCity", "airport_code", "gps_code", "iata_code", "local_code", "name", "type",
        "iso_country", "municipality", "statecode", "ElevationFt")


AIRPORT_DIMENSION_SQL = "WITH" + b.AIR_ARRIVALS_CTE + "," + b.PORT_LABELS_CTE + """,
keys AS (
  SELECT DISTINCT """ + b.SQL_PORT_CITY + """ AS portOfEntryCity
  FROM air a LEFT JOIN ports p ON p.code = a.i94port),
ap AS (""" + c.CLEAN_AIRPORTS_SQL + """)
SELECT row_number() OVER (ORDER BY k.portOfEntryCity) AS airport_id, k.portOfEntryCity, ap.ident AS airport_code,
       ap.gps_code, ap.iata_code, ap.local_code, ap.name, ap.type, ap.iso_country, ap.municipality,
       ap.iso_region_state AS statecode, ap.elevation_ft AS ElevationFt
FROM keys k LEFT JOIN ap ON ap.city = k.portOfEntryCity
"""


def arrival_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-date dimension with calendar parts and the mean home-country temperature."""
    use_utc(spark)
    arrivals = b.air_arrivals(b.read_arrivals(spark, data_dir)).select(b.arrival_date().alias("arrival_date"))
    temps = c.clean_temperature_rows(read_table(spark, data_dir, "land_temperatures"))
    return arrival_date_dim(arrivals, temps)


ARRIVAL_DATE_DIMENSION_SQL = "WITH" + b.AIR_ARRIVALS_CTE + f""",
dates AS (SELECT DISTINCT {b.SQL_ARRIVAL_DATE} AS d FROM air),
temps AS (
  SELECT dt, avg(AverageTemperature) AS t, avg(AverageTemperatureUncertainty) AS u FROM land_temperatures
  WHERE Country = 'United States' AND AverageTemperature IS NOT NULL GROUP BY dt)
SELECT strftime(d, '%Y-%m-%d') AS arrivedate_id, year(d) AS year, month(d) AS month, day(d) AS day,
       dayofweek(d) AS weekday, weekofyear(d) AS week, t AS AverageTemperature, u AS AverageTemperatureUncertainty
FROM dates LEFT JOIN temps ON temps.dt = dates.d
"""


# The fact without arrive_id, whose values are open.
ARRIVALS_FACT_SQL = "WITH" + b.AIR_ARRIVALS_CTE + "," + b.PORT_LABELS_CTE + f"""
SELECT CAST(a.cicid AS BIGINT) AS Tourist_id,
       strftime({b.SQL_ARRIVAL_DATE}, '%Y-%m-%d') AS arrivedate_id, {b.SQL_ADDRESS_TO} AS AddressTo,
       {b.SQL_PORT_CITY} AS portOfEntryCity, {b.SQL_DEPARTURE_DATE} AS departdate,
       coalesce(entdepa, 'Nil') AS arrivalFlag, coalesce(entdepd, 'Nil') AS departureFlag,
       coalesce(entdepu, 'Nil') AS updateFlag, coalesce(matflag, 'Nil') AS matchFlag,
       coalesce(dtaddto, 'Nil') AS admittedDate
FROM air a LEFT JOIN ports p ON p.code = a.i94port
"""


def build_star(spark: SparkSession, cleaned_dir: str, star_dir: str, check_keys: bool = True) -> dict[str, DataFrame]:
    """Stage the cleaned Parquet outputs by column name and load the five star tables.

    Each table is dropped and recreated (overwritten) and read back. The date
    key must be unique and the state key never NULL; otherwise this raises,
    unless ``check_keys`` leaves that to a later report.
    """
    arrivals = spark.read.parquet(f"{cleaned_dir}/arrivals")
    airports = spark.read.parquet(f"{cleaned_dir}/airports")
    states = spark.read.parquet(f"{cleaned_dir}/demographics")
    temps = spark.read.parquet(f"{cleaned_dir}/temperatures")
    tables = {
        "state": state_dim(arrivals, states),
        "tourist": tourist_dim(arrivals),
        "airport": airport_dim(arrivals, airports),
        "arrival_date": arrival_date_dim(arrivals, temps),
        "fact": arrivals_fact(arrivals),
    }
    loaded = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{star_dir}/{name}")
        loaded[name] = spark.read.parquet(f"{star_dir}/{name}")
    if not check_keys:
        return loaded
    dup_dates = loaded["arrival_date"].groupBy("arrivedate_id").count().where(F.col("count") > 1)
    null_states = loaded["state"].where(F.col("AddressTo").isNull())
    problems = dup_dates.limit(1).count() + null_states.limit(1).count()
    if problems:
        raise RuntimeError("arrivals star failed its key checks (duplicate date key or NULL state key)")
    return loaded


def arrivals_warehouse_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the inputs to Parquet, build the arrivals star from them and return its fact."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "arrivals_warehouse")
    c.write_clean_tables(spark, data_dir, f"{out}/clean")
    return build_star(spark, f"{out}/clean", f"{out}/star")["fact"].select(*FACT_COLUMNS)
