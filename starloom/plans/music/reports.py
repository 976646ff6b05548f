"""Analytical reports over the music star schema.

Each report is a function of (spark, data_dir) that reads the play log and
the song catalogue from ``data_dir`` and returns a DataFrame. Distinct-count
reports first reduce the plays to distinct (song, artist, user) rows, so the
join to the catalogue and the shuffle carry one row per listener and song
rather than one per play. Each report's SQL constant states the same result
for an independent engine over the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.relational import top_k
from starloom.plans.music import model as m
from starloom.session import use_utc

def _inputs(spark: SparkSession, data_dir: str):
    """Both tables; the optimizer prunes each scan to the columns a report uses."""
    use_utc(spark)
    return m.read_log(spark, data_dir), m.read_catalog(spark, data_dir)


# ---------------------------------------------------------------- top songs

def song_listener_counts(log: DataFrame, catalog: DataFrame, by_level: bool = False) -> DataFrame:
    """Distinct listeners per (artist name, title) of matched songs, optionally per play level."""
    group = ["level"] if by_level else []
    listens = m.plays(log).select("song", "artist", "userId", *group).distinct()
    names = m.named_matches(catalog).select(
        F.col("title").alias("k_title"), F.col("artist_name").alias("k_artist"),
        F.col("artist_label").alias("artist_name"), F.col("song_title").alias("title")).distinct()
    joined = listens.join(names, (listens["song"] == names["k_title"]) & (listens["artist"] == names["k_artist"]))
    keys = ([F.col("level").alias("user_level")] if by_level else []) + ["artist_name", "title"]
    return joined.groupBy(*keys).agg(F.count_distinct("userId").alias("number_of_users"))


def top_songs_by_listeners(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k songs with the most distinct listeners, named through the song and artist dimensions."""
    log, cat = _inputs(spark, data_dir)
    counts = song_listener_counts(log, cat)
    return top_k(counts, [F.desc("number_of_users"), F.asc("artist_name"), F.asc("title")], k)


TOP_SONGS_BY_LISTENERS_SQL = """
WITH song_first AS (
  SELECT song_id, title FROM (
    SELECT song_id, title, row_number() OVER (PARTITION BY song_id ORDER BY file_name) AS rn FROM song_catalog)
  WHERE rn = 1),
artist_first AS (
  SELECT artist_id, artist_name FROM (
    SELECT artist_id, artist_name, row_number() OVER (PARTITION BY artist_id ORDER BY file_name) AS rn
    FROM song_catalog)
  WHERE rn = 1),
fact AS (
  SELECT p.userId, c.song_id, c.artist_id
  FROM play_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
  WHERE p.page = 'NextSong')
SELECT a.artist_name, s.title, count(DISTINCT f.userId) AS number_of_users
FROM fact f JOIN song_first s ON f.song_id = s.song_id JOIN artist_first a ON f.artist_id = a.artist_id
GROUP BY a.artist_name, s.title
ORDER BY number_of_users DESC, a.artist_name, s.title
LIMIT 10
"""


def top_songs_by_level(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k (play level, song) pairs with the most distinct listeners, over all levels together."""
    log, cat = _inputs(spark, data_dir)
    counts = song_listener_counts(log, cat, by_level=True)
    return top_k(counts, [F.desc("number_of_users"), F.asc("user_level"), F.asc("artist_name"), F.asc("title")], k)


TOP_SONGS_BY_LEVEL_SQL = """
WITH song_first AS (
  SELECT song_id, title FROM (
    SELECT song_id, title, row_number() OVER (PARTITION BY song_id ORDER BY file_name) AS rn FROM song_catalog)
  WHERE rn = 1),
artist_first AS (
  SELECT artist_id, artist_name FROM (
    SELECT artist_id, artist_name, row_number() OVER (PARTITION BY artist_id ORDER BY file_name) AS rn
    FROM song_catalog)
  WHERE rn = 1),
fact AS (
  SELECT p.userId, p.level, c.song_id, c.artist_id
  FROM play_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
  WHERE p.page = 'NextSong')
SELECT f.level AS user_level, a.artist_name, s.title, count(DISTINCT f.userId) AS number_of_users
FROM fact f JOIN song_first s ON f.song_id = s.song_id JOIN artist_first a ON f.artist_id = a.artist_id
GROUP BY f.level, a.artist_name, s.title
ORDER BY number_of_users DESC, user_level, a.artist_name, s.title
LIMIT 10
"""


# ---------------------------------------------------------------- listeners and users

def top_locations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k (level, location) pairs of matched plays with the most distinct users."""
    log, cat = _inputs(spark, data_dir)
    rows = m.plays(log).select("song", "artist", "level", "location", "userId").distinct()
    keys = cat.select("title", "artist_name").distinct()
    matched = rows.join(keys, (rows["song"] == keys["title"]) & (rows["artist"] == keys["artist_name"]), "left_semi")
    counts = matched.groupBy(F.col("level").alias("user_level"), "location").agg(
        F.count_distinct("userId").alias("number_of_users"))
    return top_k(counts, [F.desc("number_of_users"), F.asc("user_level"), F.asc_nulls_last("location")], k)


TOP_LOCATIONS_SQL = """
SELECT p.level AS user_level, p.location, count(DISTINCT p.userId) AS number_of_users
FROM play_log p
WHERE p.page = 'NextSong'
  AND EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)
GROUP BY p.level, p.location
ORDER BY number_of_users DESC, user_level, p.location NULLS LAST
LIMIT 10
"""


def songs_per_user(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k (user, play level) pairs that played the most different matched songs."""
    log, cat = _inputs(spark, data_dir)
    rows = m.plays(log).select("song", "artist", "userId", "level").distinct()
    keys = cat.select("title", "artist_name", "song_id").distinct()
    joined = rows.join(keys, (rows["song"] == keys["title"]) & (rows["artist"] == keys["artist_name"]))
    counts = joined.groupBy(F.col("userId").alias("user_id"), "level").agg(
        F.count_distinct("song_id").alias("song_count"))
    return top_k(counts, [F.desc("song_count"), F.asc("user_id"), F.asc("level")], k)


SONGS_PER_USER_SQL = """
SELECT p.userId AS user_id, p.level, count(DISTINCT c.song_id) AS song_count
FROM play_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
WHERE p.page = 'NextSong'
GROUP BY p.userId, p.level
ORDER BY song_count DESC, user_id, p.level
LIMIT 15
"""


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays whose (title, artist name) no catalogue record carries, counted per title and artist.

    Plays are first reduced to play counts per (artist, song, user), so the
    anti-join to the catalogue and the final grouping carry one row per
    listener and song instead of one per play.
    """
    log, cat = _inputs(spark, data_dir)
    rows = m.unique_lines(m.plays(log))
    per_user = rows.groupBy("artist", "song", "userId").agg(F.count(F.lit(1)).alias("_n"))
    keys = cat.select("title", "artist_name").distinct()
    missing = per_user.join(keys, (per_user["song"] == keys["title"]) & (per_user["artist"] == keys["artist_name"]),
                            "left_anti")
    return missing.groupBy("artist", "song").agg(F.sum("_n").cast("long").alias("plays"),
                                                 F.count("userId").alias("listeners"))


UNMATCHED_PLAYS_SQL = """
WITH plays AS (
  SELECT DISTINCT ON (file_name, line_no) * FROM play_log WHERE page = 'NextSong')
SELECT p.artist, p.song, count(*) AS plays, count(DISTINCT p.userId) AS listeners
FROM plays p
WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)
GROUP BY p.artist, p.song
"""


# ---------------------------------------------------------------- fact-row reports

_WAREHOUSE_FACT_CTE = """
fact AS (
  SELECT DISTINCT make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.userId AS user_id, p.level,
         c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM play_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
  WHERE p.page = 'NextSong')"""


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of songplay fact rows per subscription level (plays, not users)."""
    log, cat = _inputs(spark, data_dir)
    return m.warehouse_fact_counts(log, cat, ["level"]).withColumnRenamed("fact_rows", "plays")


PLAYS_BY_LEVEL_SQL = "WITH" + _WAREHOUSE_FACT_CTE + """
SELECT level, count(*) AS plays FROM fact GROUP BY level
"""


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplay fact rows per UTC hour of day, busiest hour first."""
    log, cat = _inputs(spark, data_dir)
    counts = m.warehouse_fact_counts(log, cat, [F.hour("start_time").alias("hour")]).withColumnRenamed("fact_rows", "hour_count")
    return counts.orderBy(F.desc("hour_count"), F.asc("hour"))


TRAFFIC_BY_HOUR_SQL = "WITH" + _WAREHOUSE_FACT_CTE + """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS hour_count
FROM fact GROUP BY 1 ORDER BY hour_count DESC, hour
"""


def top_artists(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k artists with the most songplay fact rows, named by their first catalogue record."""
    log, cat = _inputs(spark, data_dir)
    counts = m.warehouse_fact_counts(log, cat, by_song=["artist_id"]).withColumnRenamed("fact_rows", "songcount")
    names = cat.groupBy("artist_id").agg(F.min_by("artist_name", "file_name").alias("artist_name"))
    ranked = top_k(counts, [F.desc("songcount"), F.asc("artist_id")], k)
    return ranked.join(names, "artist_id").select("artist_id", "artist_name", "songcount") \
        .orderBy(F.desc("songcount"), F.asc("artist_id"))


TOP_ARTISTS_SQL = "WITH" + _WAREHOUSE_FACT_CTE + """,
artist_first AS (
  SELECT artist_id, artist_name FROM (
    SELECT artist_id, artist_name, row_number() OVER (PARTITION BY artist_id ORDER BY file_name) AS rn
    FROM song_catalog)
  WHERE rn = 1)
SELECT f.artist_id, a.artist_name, count(*) AS songcount
FROM fact f JOIN artist_first a ON f.artist_id = a.artist_id
GROUP BY f.artist_id, a.artist_name
ORDER BY songcount DESC, f.artist_id
LIMIT 5
"""


# ---------------------------------------------------------------- data-quality views of matching

def play_length_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (artist, song): plays matched on title and artist, how many also match a duration exactly,
    and the largest gap (seconds) between a play's length and its closest catalogue duration.

    Explains why a join that also requires equal durations drops plays.
    """
    log, cat = _inputs(spark, data_dir)
    plays = m.unique_lines(m.plays(log)).select("file_name", "line_no", "artist", "song", "length")
    keys = cat.select("title", "artist_name", "duration").distinct()
    joined = plays.join(keys, (plays["song"] == keys["title"]) & (plays["artist"] == keys["artist_name"]))
    per_play = joined.groupBy("file_name", "line_no", "artist", "song").agg(
        F.min(F.abs(F.col("length") - F.col("duration"))).alias("gap"))
    return per_play.groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("matched_plays"),
        F.count_if(F.col("gap") == 0).alias("exact_plays"),
        F.max("gap").alias("max_gap_seconds"))


PLAY_LENGTH_MISMATCHES_SQL = """
WITH p AS (SELECT DISTINCT ON (file_name, line_no) * FROM play_log WHERE page = 'NextSong'),
k AS (SELECT DISTINCT title, artist_name, duration FROM song_catalog),
per_play AS (
  SELECT p.file_name, p.line_no, p.artist, p.song, min(abs(p.length - k.duration)) AS gap
  FROM p JOIN k ON p.song = k.title AND p.artist = k.artist_name
  GROUP BY 1, 2, 3, 4)
SELECT artist, song, count(*) AS matched_plays, count(*) FILTER (WHERE gap = 0) AS exact_plays,
       max(gap) AS max_gap_seconds
FROM per_play GROUP BY artist, song
"""
