"""Keyed music dimensions and the warehouse star's row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.music import model as m
from starloom.session import use_utc


def song_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per song_id, taken from the first catalogue record of that id (file_name order)."""
    use_utc(spark)
    return m.song_dimension(m.read_catalog(spark, data_dir))


SONG_DIMENSION_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_name) AS rn FROM song_catalog)
WHERE rn = 1
"""


def artist_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per artist_id: first name seen, last location and coordinates seen (file_name order)."""
    use_utc(spark)
    return m.artist_dimension(m.read_catalog(spark, data_dir))


ARTIST_DIMENSION_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_name) AS first_rn,
            row_number() OVER (PARTITION BY artist_id ORDER BY file_name DESC) AS last_rn
  FROM song_catalog)
SELECT f.artist_id, f.artist_name AS name, l.artist_location AS location,
       l.artist_latitude AS latitude, l.artist_longitude AS longitude
FROM ranked f JOIN ranked l ON f.artist_id = l.artist_id AND l.last_rn = 1
WHERE f.first_rn = 1
"""


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listening user: names and gender from the earliest play, level from the latest."""
    use_utc(spark)
    return m.user_dimension_from_plays(m.plays(m.read_log(spark, data_dir)))


USER_DIMENSION_SQL = """
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userId
                               ORDER BY ts, sessionId, itemInSession, file_name, line_no) AS first_rn,
            row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                                                         file_name DESC, line_no DESC) AS last_rn
  FROM p)
SELECT f.userId AS user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM ranked f JOIN ranked l ON f.userId = l.userId AND l.last_rn = 1
WHERE f.first_rn = 1
"""


def _play_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.plays(m.read_log(spark, data_dir)).select(m.start_second().alias("start_time"))


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct play start second with its calendar parts (weekday 0 = Monday)."""
    use_utc(spark)
    return m.time_dimension_from(_play_starts(spark, data_dir), first_day="monday")


_START_TIMES = "(SELECT make_timestamp((ts // 1000) * 1000000) AS start_time FROM play_log WHERE page = 'NextSong')"

TIME_DIMENSION_SQL = f"""
SELECT DISTINCT start_time, hour(start_time) AS hour, day(start_time) AS day, weekofyear(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year, isodow(start_time) - 1 AS weekday
FROM {_START_TIMES}
"""


def latest_start_times(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k latest rows of the time dimension (weekday 0 = Sunday), latest first."""
    use_utc(spark)
    dim = m.time_dimension_from(_play_starts(spark, data_dir), first_day="sunday")
    return dim.orderBy(F.desc("start_time")).limit(k)


LATEST_START_TIMES_SQL = f"""
SELECT DISTINCT start_time, hour(start_time) AS hour, day(start_time) AS day, weekofyear(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year, dayofweek(start_time) AS weekday
FROM {_START_TIMES}
ORDER BY start_time DESC
LIMIT 5
"""


def warehouse_tables(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The warehouse star as distinct rows: staging copies, fact and four dimensions."""
    play_rows = m.plays(log)
    return {
        "staging_events": log,
        "staging_songs": catalog,
        "songplays": m.warehouse_fact(log, catalog),
        "users": m.distinct_users(play_rows),
        "songs": m.distinct_songs(catalog),
        "artists": m.distinct_artists(catalog),
        "time": m.time_dimension_from(play_rows.select(m.start_second().alias("start_time")), "sunday"),
    }


def star_row_counts(spark: SparkSession, data_dir: str, where: dict[str, str] | None = None) -> DataFrame:
    """Row counts of the warehouse star tables, staging tables included, in one job.

    ``where`` optionally maps a table name to an SQL condition on its columns;
    that table then counts only the rows meeting it.
    """
    use_utc(spark)
    log, catalog = m.read_log(spark, data_dir), m.read_catalog(spark, data_dir)
    tables = warehouse_tables(log, catalog)
    where = where or {}
    unknown = set(where) - set(tables)
    if unknown:
        raise ValueError(f"no such star tables: {sorted(unknown)}")
    counts = [(df.where(where[name]) if name in where else df).agg(F.count(F.lit(1)).alias("row_count"))
              for name, df in tables.items() if name != "songplays" or name in where]
    names = [name for name in tables if name != "songplays" or name in where]
    if "songplays" not in where:  # counted without making its rows
        counts.append(m.warehouse_fact_counts(log, catalog).withColumnRenamed("fact_rows", "row_count"))
        names.append("songplays")
    counts = [df.select(F.lit(name).alias("table_name"), "row_count") for name, df in zip(names, counts)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


STAR_ROW_COUNTS_SQL = f"""
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM play_log
UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog
UNION ALL SELECT 'songplays', count(*) FROM (
  SELECT DISTINCT make_timestamp((p.ts // 1000) * 1000000), p.userId, p.level, c.song_id, c.artist_id,
         p.sessionId, p.location, p.userAgent
  FROM play_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
  WHERE p.page = 'NextSong')
UNION ALL SELECT 'users', count(*) FROM (
  SELECT DISTINCT userId, firstName, lastName, gender, level FROM play_log WHERE page = 'NextSong')
UNION ALL SELECT 'songs', count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
UNION ALL SELECT 'artists', count(*) FROM (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
UNION ALL SELECT 'time', count(*) FROM (SELECT DISTINCT start_time FROM {_START_TIMES})
"""


def artist_location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose catalogue records disagree on location or coordinates.

    Such artists appear more than once in a distinct-row artist table and can
    inflate joins; the keyed artist dimension takes the last record's place.
    """
    use_utc(spark)
    cat = m.read_catalog(spark, data_dir)
    place = F.struct("artist_location", "artist_latitude", "artist_longitude")
    grouped = cat.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(place).alias("places"),
        F.min_by("artist_location", "file_name").alias("first_location"),
        F.max_by("artist_location", "file_name").alias("last_location"))
    return grouped.where(F.col("places") > 1)


ARTIST_LOCATION_CONFLICTS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_name) AS f,
            row_number() OVER (PARTITION BY artist_id ORDER BY file_name DESC) AS l
  FROM song_catalog),
g AS (
  SELECT artist_id, count(*) AS records,
         count(DISTINCT struct_pack(a := artist_location, b := artist_latitude, c := artist_longitude)) AS places,
         any_value(artist_location) FILTER (WHERE f = 1) AS first_location,
         any_value(artist_location) FILTER (WHERE l = 1) AS last_location
  FROM r GROUP BY artist_id)
SELECT * FROM g WHERE places > 1
"""
