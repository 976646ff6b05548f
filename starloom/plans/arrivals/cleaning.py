"""Cleaning of the four arrival inputs, each written as Parquet for the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import NIL, address_field, after_first, coordinate_text, split_token
from starloom.operators.cleaning import impute_mean, keep_first_per_key, regrain
from starloom.operators.geo import nearest_place
from starloom.operators.keys import key_unique
from starloom.plans.arrivals import base as b
from starloom.session import run_dir, use_utc
from starloom.sources.sinks import replace_partitioned
from starloom.sources.tables import read_table

HOME_COUNTRY = "US"
HOME_COUNTRY_NAME = "United States"

# ---------------------------------------------------------------- arrivals

# The cleaned arrival columns, in output order.
CLEAN_ARRIVAL_COLUMNS = [
    "cicid", "citizenship", "resident", "port_code", "port_city", "port_state", "arrival_date", "mode",
    "address_to", "departure_date", "age", "visa", "count", "date_filed", "visapost", "occupation",
    "arrival_flag", "departure_flag", "update_flag", "match_flag", "birth_year", "admitted_until",
    "gender", "ins_number", "airline", "admission_number", "flight_number", "visatype",
]


def clean_arrival_rows(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Fill, decode, split, convert, filter and deduplicate arrival records.

    Air arrivals only, age (NULL read as 0) at least 0, one row per cicid
    (the record with the largest _c0). Codes become labels ('No record' when
    unknown), the port label splits into city and state, day numbers become
    dates, and missing text becomes 'Nil'. Adds year and month of arrival
    for partitioning.
    """
    books = b.Codebooks(codes)
    rows = b.air_arrivals(raw)
    rows = b.decode(rows, "i94cit", books["country"], "citizenship")
    rows = b.decode(rows, "i94res", books["country"], "resident")
    rows = b.decode(rows, "i94visa", books["visa"], "visa")
    rows = b.decode(rows, "i94mode", books["mode"], "mode")
    rows = b.decode(rows, "i94port", books["port"], "port_label")
    second = F.trim(split_token("port_label", ",", 1))
    port_state = F.coalesce(F.when(F.get(F.split(second, " "), 0) != "", F.upper(F.get(F.split(second, " "), 0))),
                            F.lit(NIL))
    arrival = b.arrival_date()
    out = rows.select(
        F.col("cicid").try_cast("long").alias("cicid"),
        "citizenship", "resident",
        F.col("i94port").alias("port_code"),
        b.port_city("port_label").alias("port_city"),
        port_state.alias("port_state"),
        arrival.alias("arrival_date"),
        "mode",
        b.address_to().alias("address_to"),
        b.departure_date().alias("departure_date"),
        b.whole("i94bir", null_as_zero=True).alias("age"),
        "visa",
        b.whole("count", null_as_zero=True).alias("count"),
        b.nil("dtadfile").alias("date_filed"),
        b.nil("visapost").alias("visapost"),
        b.nil("occup").alias("occupation"),
        b.nil("entdepa").alias("arrival_flag"),
        b.nil("entdepd").alias("departure_flag"),
        b.nil("entdepu").alias("update_flag"),
        b.nil("matflag").alias("match_flag"),
        b.whole("biryear", null_as_zero=True).alias("birth_year"),
        b.nil("dtaddto").alias("admitted_until"),
        b.nil("gender").alias("gender"),
        b.nil("insnum").alias("ins_number"),
        b.nil("airline").alias("airline"),
        b.whole("admnum", "long").alias("admission_number"),
        b.nil("fltno").alias("flight_number"),
        b.nil("visatype").alias("visatype"),
        F.year(arrival).alias("year"),
        F.month(arrival).alias("month"),
    )
    return out


def clean_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned air arrivals written as Parquet partitioned by year and month of arrival; returns them read back."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "clean_arrivals")
    rows = clean_arrival_rows(b.read_arrivals(spark, data_dir), b.read_codes(spark, data_dir))
    return replace_partitioned(rows, out, ["year", "month"])


CLEAN_ARRIVALS_SQL = "WITH" + b.AIR_ARRIVALS_CTE + "," + b.numeric_book_cte("country") + "," + \
    b.numeric_book_cte("visa") + "," + b.numeric_book_cte("mode") + "," + b.PORT_LABELS_CTE + f""",
labelled AS (
  SELECT a.*, coalesce(p.label, 'No record') AS port_label, ci.label AS cit, re.label AS res, v.label AS vis,
         m.label AS md
  FROM air a
  LEFT JOIN ports p ON p.code = a.i94port
  LEFT JOIN country_book ci ON ci.code = a.i94cit
  LEFT JOIN country_book re ON re.code = a.i94res
  LEFT JOIN visa_book v ON v.code = a.i94visa
  LEFT JOIN mode_book m ON m.code = a.i94mode)
SELECT CAST(cicid AS BIGINT) AS cicid, coalesce(cit, 'No record') AS citizenship,
       coalesce(res, 'No record') AS resident, i94port AS port_code,
       lower(trim(split_part(port_label, ',', 1))) AS port_city,
       coalesce(nullif(upper(split_part(trim(split_part(port_label, ',', 2)), ' ', 1)), ''), 'Nil') AS port_state,
       {b.SQL_ARRIVAL_DATE} AS arrival_date, coalesce(md, 'No record') AS mode, {b.SQL_ADDRESS_TO} AS address_to,
       {b.SQL_DEPARTURE_DATE} AS departure_date, CAST(trunc(coalesce(i94bir, 0)) AS INTEGER) AS age,
       coalesce(vis, 'No record') AS visa, CAST(trunc(coalesce(count, 0)) AS INTEGER) AS count,
       coalesce(dtadfile, 'Nil') AS date_filed, coalesce(visapost, 'Nil') AS visapost,
       coalesce(occup, 'Nil') AS occupation, coalesce(entdepa, 'Nil') AS arrival_flag,
       coalesce(entdepd, 'Nil') AS departure_flag, coalesce(entdepu, 'Nil') AS update_flag,
       coalesce(matflag, 'Nil') AS match_flag, CAST(trunc(coalesce(biryear, 0)) AS INTEGER) AS birth_year,
       coalesce(dtaddto, 'Nil') AS admitted_until, coalesce(gender, 'Nil') AS gender,
       coalesce(insnum, 'Nil') AS ins_number, coalesce(airline, 'Nil') AS airline,
       CAST(trunc(admnum) AS BIGINT) AS admission_number, coalesce(fltno, 'Nil') AS flight_number,
       coalesce(visatype, 'Nil') AS visatype,
       CAST(year({b.SQL_ARRIVAL_DATE}) AS INTEGER) AS year, CAST(month({b.SQL_ARRIVAL_DATE}) AS INTEGER) AS month
FROM labelled
"""


# ---------------------------------------------------------------- airports

def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airport_codes")


def clean_airport_rows(airports: DataFrame) -> DataFrame:
    """Home-country airports, one per city extracted from the geocoded address.

    The region gives the state; elevation becomes a whole number (0 when
    missing or unreadable); missing codes become 'Nil'. Among airports of one
    city (including 'Nil'), the smallest ident wins, then the smallest _c0.
    """
    home = airports.where(F.col("iso_country") == HOME_COUNTRY)
    elevation = F.coalesce(F.col("elevation_ft").try_cast("double").try_cast("int"), F.lit(0))
    rows = home.select(
        address_field("geocode", "city").alias("city"),
        "ident", "type", "name", "iso_country",
        F.upper(after_first("iso_region", "-")).alias("iso_region_state"),
        b.nil("municipality").alias("municipality"),
        b.nil("gps_code").alias("gps_code"),
        b.nil("iata_code").alias("iata_code"),
        b.nil("local_code").alias("local_code"),
        elevation.alias("elevation_ft"),
        "latitude_deg", "longitude_deg", "geocode", "_c0",
    )
    return keep_first_per_key(rows, ["city"], ["ident", "_c0"]).drop("_c0")


def clean_airports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned airports (one per city), written as Parquet; returns them read back."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "clean_airports")
    clean_airport_rows(read_airports(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


CLEAN_AIRPORTS_SQL = r"""
WITH home AS (
  SELECT *,
    coalesce(lower(trim(coalesce(
      nullif(regexp_extract(geocode, '[''"]city[''"]\s*:\s*''([^'']*)''', 1), ''),
      nullif(regexp_extract(geocode, '[''"]city[''"]\s*:\s*"([^"]*)"', 1), '')))), 'Nil') AS city
  FROM airport_codes WHERE iso_country = 'US'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY ident, _c0) AS rn FROM home)
SELECT city, ident, type, name, iso_country,
       upper(CASE WHEN strpos(iso_region, '-') > 0 THEN substr(iso_region, strpos(iso_region, '-') + 1) END)
         AS iso_region_state,
       coalesce(municipality, 'Nil') AS municipality, coalesce(gps_code, 'Nil') AS gps_code,
       coalesce(iata_code, 'Nil') AS iata_code, coalesce(local_code, 'Nil') AS local_code,
       coalesce(CAST(trunc(TRY_CAST(elevation_ft AS DOUBLE)) AS INTEGER), 0) AS elevation_ft,
       latitude_deg, longitude_deg, geocode
FROM ranked WHERE rn = 1
"""


def prepare_airport_rows(airports: DataFrame, places: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Home-country airports with state code, coordinate text and the nearest place within ``max_km``."""
    home = airports.where(F.col("iso_country") == HOME_COUNTRY)
    rows = home.select(
        "_c0", "ident", "type", "name", "elevation_ft", "iso_country", "iso_region", "municipality", "gps_code",
        "iata_code", "local_code",
        F.upper(after_first("iso_region", "-")).alias("state_code"),
        "latitude_deg", "longitude_deg",
        coordinate_text("latitude_deg", "longitude_deg").alias("coordinate"),
        F.col("latitude_deg").try_cast("double").alias("_lat"),
        F.col("longitude_deg").try_cast("double").alias("_lon"),
    )
    return nearest_place(rows, "_c0", "_lat", "_lon", places, "place_id", "latitude", "longitude",
                         ["place_name"], max_km).drop("_lat", "_lon")


def prepare_airports(spark: SparkSession, data_dir: str, max_km: float = 50.0) -> DataFrame:
    """Home-country airports with their state code, coordinate and nearest gazetteer place."""
    use_utc(spark)
    airports = read_airports(spark, data_dir)
    places = read_table(spark, data_dir, "gazetteer")
    out = prepare_airport_rows(airports, places, max_km)
    return out.select("_c0", "ident", "type", "name", "elevation_ft", "iso_country", "iso_region", "municipality",
                      "gps_code", "iata_code", "local_code", "state_code", "latitude_deg", "longitude_deg",
                      "coordinate", "place_id", "place_name", "distance_km")


PREPARE_AIRPORTS_SQL = """
WITH home AS (
  SELECT *, TRY_CAST(latitude_deg AS DOUBLE) AS lat, TRY_CAST(longitude_deg AS DOUBLE) AS lon
  FROM airport_codes WHERE iso_country = 'US'),
pairs AS (
  SELECT h._c0, g.place_id, g.place_name,
         2 * 6371.0 * asin(sqrt(
           pow(sin(radians(g.latitude - h.lat) / 2), 2)
           + cos(radians(h.lat)) * cos(radians(g.latitude)) * pow(sin(radians(g.longitude - h.lon) / 2), 2)))
           AS distance_km
  FROM home h, gazetteer g
  WHERE h.lat IS NOT NULL AND h.lon IS NOT NULL),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY _c0 ORDER BY distance_km, place_id) AS rn
    FROM pairs WHERE distance_km <= 50.0)
  WHERE rn = 1)
SELECT h._c0, h.ident, h.type, h.name, h.elevation_ft, h.iso_country, h.iso_region, h.municipality, h.gps_code,
       h.iata_code, h.local_code,
       upper(CASE WHEN strpos(h.iso_region, '-') > 0 THEN substr(h.iso_region, strpos(h.iso_region, '-') + 1) END)
         AS state_code,
       h.latitude_deg, h.longitude_deg, h.latitude_deg || ',' || h.longitude_deg AS coordinate,
       b.place_id, b.place_name, b.distance_km
FROM home h LEFT JOIN best b ON h._c0 = b._c0
"""


# ---------------------------------------------------------------- demographics

MEASURES = ["median_age", "male_population", "female_population", "total_population", "number_of_veterans",
            "foreign_born", "average_household_size"]
# Output names of the state-level demographics.
STATE_COLUMNS = {
    "state_code": "StateCode", "state_name": "State", "median_age": "MedianAge", "male_population": "MalePopulation",
    "female_population": "FemalePopulation", "total_population": "TotalPopulation",
    "number_of_veterans": "NumberOfVeterans", "foreign_born": "ForeignBorn",
    "average_household_size": "AverageHouseholdSize",
}
IMPUTED = ["male_population", "female_population", "number_of_veterans", "foreign_born", "average_household_size"]


def read_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_demographics")


def clean_demographic_rows(raw: DataFrame) -> DataFrame:
    """State demographics: impute city measures, keep one row per city, aggregate to states.

    Means come from rows complete in every column that matters; integer
    measures take the mean cut toward zero. Distinct city rows then sum to
    state totals (NULLs ignored), with unweighted means of age and household
    size.
    """
    cased = raw.select(F.lower("city").alias("city"), F.lower("state_name").alias("state_name"),
                       F.upper("state_code").alias("state_code"), "race", *MEASURES)
    filled = impute_mean(cased, IMPUTED, complete_over=["city", "state_name", *MEASURES, "state_code", "race"])
    cities = filled.select("city", "state_name", "state_code", *MEASURES).distinct()
    states = regrain(cities, ["state_code", "state_name"],
                     sums=["male_population", "female_population", "total_population", "number_of_veterans",
                           "foreign_born"],
                     means=["median_age", "average_household_size"], rename=STATE_COLUMNS)
    return states.select("StateCode", "State", "MedianAge", *[F.col(c).cast("long").alias(c) for c in (
        "MalePopulation", "FemalePopulation", "TotalPopulation", "NumberOfVeterans", "ForeignBorn")],
        "AverageHouseholdSize")


def clean_demographics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """State demographics written as Parquet; returns them read back."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "clean_demographics")
    clean_demographic_rows(read_demographics(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


CLEAN_DEMOGRAPHICS_CTE = """
cased AS (
  SELECT lower(city) AS city, lower(state_name) AS state_name, upper(state_code) AS state_code, race,
         median_age, male_population, female_population, total_population, number_of_veterans, foreign_born,
         average_household_size
  FROM city_demographics),
means AS (
  SELECT avg(male_population) AS m, avg(female_population) AS f, avg(number_of_veterans) AS v,
         avg(foreign_born) AS fb, avg(average_household_size) AS h
  FROM cased
  WHERE city IS NOT NULL AND state_name IS NOT NULL AND state_code IS NOT NULL AND race IS NOT NULL
    AND median_age IS NOT NULL AND male_population IS NOT NULL AND female_population IS NOT NULL
    AND total_population IS NOT NULL AND number_of_veterans IS NOT NULL AND foreign_born IS NOT NULL
    AND average_household_size IS NOT NULL),
cities AS (
  SELECT DISTINCT c.city, c.state_name, c.state_code, c.median_age,
         coalesce(c.male_population, CAST(trunc(means.m) AS INTEGER)) AS male_population,
         coalesce(c.female_population, CAST(trunc(means.f) AS INTEGER)) AS female_population,
         c.total_population,
         coalesce(c.number_of_veterans, CAST(trunc(means.v) AS INTEGER)) AS number_of_veterans,
         coalesce(c.foreign_born, CAST(trunc(means.fb) AS INTEGER)) AS foreign_born,
         coalesce(c.average_household_size, means.h) AS average_household_size
  FROM cased c, means),
states AS (
  SELECT state_code AS StateCode, state_name AS State, avg(median_age) AS MedianAge,
         CAST(sum(male_population) AS BIGINT) AS MalePopulation,
         CAST(sum(female_population) AS BIGINT) AS FemalePopulation,
         CAST(sum(total_population) AS BIGINT) AS TotalPopulation,
         CAST(sum(number_of_veterans) AS BIGINT) AS NumberOfVeterans,
         CAST(sum(foreign_born) AS BIGINT) AS ForeignBorn,
         avg(average_household_size) AS AverageHouseholdSize
  FROM cities GROUP BY state_code, state_name)"""

CLEAN_DEMOGRAPHICS_SQL = "WITH" + CLEAN_DEMOGRAPHICS_CTE + "\nSELECT * FROM states\n"


# ---------------------------------------------------------------- temperatures

def clean_temperature_rows(raw: DataFrame) -> DataFrame:
    """Home-country monthly readings that have a value, state lower-cased, with year and a unique id."""
    rows = raw.where((F.col("Country") == HOME_COUNTRY_NAME) & F.col("AverageTemperature").isNotNull())
    rows = rows.select("dt", "AverageTemperature", "AverageTemperatureUncertainty", "Country",
                       F.lower("State").alias("state"), F.year("dt").alias("year"))
    return key_unique(rows, "id")


def clean_temperatures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned temperatures written as Parquet partitioned by year; returns them read back."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "clean_temperatures")
    rows = clean_temperature_rows(read_table(spark, data_dir, "land_temperatures"))
    back = replace_partitioned(rows, out, ["year"])
    return back.select("id", "dt", "AverageTemperature", "AverageTemperatureUncertainty", "Country", "state",
                       F.col("year").cast("int").alias("year"))


CLEAN_TEMPERATURES_ROWS_SQL = """
SELECT dt, AverageTemperature, AverageTemperatureUncertainty, Country, lower(State) AS state,
       CAST(year(dt) AS INTEGER) AS year
FROM land_temperatures WHERE Country = 'United States' AND AverageTemperature IS NOT NULL
"""


def write_clean_tables(spark: SparkSession, data_dir: str, out: str) -> dict[str, DataFrame]:
    """Clean all four arrival inputs into Parquet folders below ``out``; returns each folder read back."""
    return {
        "arrivals": clean_arrivals(spark, data_dir, f"{out}/arrivals"),
        "airports": clean_airports(spark, data_dir, f"{out}/airports"),
        "demographics": clean_demographics(spark, data_dir, f"{out}/demographics"),
        "temperatures": clean_temperatures(spark, data_dir, f"{out}/temperatures"),
    }


def arrivals_lake_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean all four arrival inputs into Parquet folders; returns each folder's name, path and row count."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "arrivals_lake")
    written = write_clean_tables(spark, data_dir, out)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.lit(f"{out}/{name}").alias("path"), "rows") for name, df in written.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
