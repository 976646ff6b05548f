"""Query tables: one denormalised table per question, keyed like a wide-column store.

Rows come from log rows that name an artist. A later row (in file_name, then
line_no order) replaces an earlier one with the same key, as inserts into a
key-value store do. Each table is stored with one key's rows together and
sorted by the clustering columns: range partitioning on the full key keeps a
hot key's rows contiguous while splitting it over adjacent files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.merge import merge_last_write_wins
from starloom.plans.music import model as m
from starloom.session import run_dir, use_utc
from starloom.sources.sinks import NULL_MARKER, layout_query_table, scan_csv_typed, sink_csv

EXTRACT_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                   "location", "sessionId", "song", "userId"]


def event_extract(log: DataFrame, keep_order: bool = False) -> DataFrame:
    """Log rows with a non-empty artist, 11 columns, userId as a whole number; repeats stay."""
    rows = log.where(F.col("artist") != "")
    cols = [F.col(c) if c != "userId" else F.col("userId").try_cast("long").alias("userId") for c in EXTRACT_COLUMNS]
    if keep_order:
        cols += [F.col(c) for c in m.LOAD_ORDER]
    return rows.select(*cols)


def by_session_item(extract: DataFrame) -> DataFrame:
    """Key (session, item) → artist, song, length of the last row with that key."""
    rows = extract.select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                          "artist", "song", "length", *m.LOAD_ORDER)
    return merge_last_write_wins(None, rows, ["session_id", "item_in_session"], m.LOAD_ORDER) \
        .select("session_id", "item_in_session", "artist", "song", "length")


def by_user_session(extract: DataFrame) -> DataFrame:
    """Key (user, session, item) → artist, song and the user's name of the last row with that key."""
    rows = extract.select(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
                          F.col("itemInSession").alias("item_in_session"), "artist", "song",
                          F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                          *m.LOAD_ORDER)
    return merge_last_write_wins(None, rows, ["user_id", "session_id", "item_in_session"], m.LOAD_ORDER) \
        .select("user_id", "session_id", "item_in_session", "artist", "song", "first_name", "last_name")


def by_song(extract: DataFrame) -> DataFrame:
    """Key (song, user) → the listener's name from the last row; repeat listens collapse."""
    rows = extract.select("song", F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                          F.col("lastName").alias("last_name"), *m.LOAD_ORDER)
    return merge_last_write_wins(None, rows, ["song", "user_id"], m.LOAD_ORDER) \
        .select("song", "user_id", "first_name", "last_name")


def _store(spark: SparkSession, df: DataFrame, job: str, partition_key: list[str], clustering: list[str],
           out_dir: str | None) -> DataFrame:
    out = out_dir or run_dir(spark, job)
    layout_query_table(df, partition_key, clustering).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def plays_by_session_item(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored query table keyed by (session, item): what was heard at each position."""
    use_utc(spark)
    table = by_session_item(event_extract(m.read_log(spark, data_dir), keep_order=True))
    return _store(spark, table, "plays_by_session_item", ["session_id"], ["item_in_session"], out_dir)


PLAYS_BY_SESSION_ITEM_SQL = """
SELECT sessionId AS session_id, itemInSession AS item_in_session, artist, song, length FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY file_name DESC, line_no DESC) AS rn
  FROM play_log WHERE artist <> '')
WHERE rn = 1
"""


def plays_by_user_session(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored query table keyed by (user, session, item): song and listener name."""
    use_utc(spark)
    table = by_user_session(event_extract(m.read_log(spark, data_dir), keep_order=True))
    return _store(spark, table, "plays_by_user_session", ["user_id", "session_id"], ["item_in_session"], out_dir)


PLAYS_BY_USER_SESSION_SQL = """
SELECT TRY_CAST(userId AS BIGINT) AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
       artist, song, firstName AS first_name, lastName AS last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY TRY_CAST(userId AS BIGINT), sessionId, itemInSession
                               ORDER BY file_name DESC, line_no DESC) AS rn
  FROM play_log WHERE artist <> '')
WHERE rn = 1
"""


def listeners_by_song(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored query table keyed by (song title, user): the listener's name."""
    use_utc(spark)
    table = by_song(event_extract(m.read_log(spark, data_dir), keep_order=True))
    return _store(spark, table, "listeners_by_song", ["song"], ["user_id"], out_dir)


LISTENERS_BY_SONG_SQL = """
SELECT song, TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY song, TRY_CAST(userId AS BIGINT)
                               ORDER BY file_name DESC, line_no DESC) AS rn
  FROM play_log WHERE artist <> '')
WHERE rn = 1
"""


def song_at_position(spark: SparkSession, data_dir: str, session: int | None = None,
                     item: int | None = None) -> DataFrame:
    """Artist, title and length heard at one (session, item); defaults to the earliest position logged."""
    use_utc(spark)
    log = m.read_log(spark, data_dir).where(F.col("artist") != "")
    if session is None or item is None:
        first = log.agg(F.min(F.struct("ts", "sessionId", "itemInSession")).alias("t")).select("t.*").first()
        session, item = first["sessionId"], first["itemInSession"]
    hit = log.where((F.col("sessionId") == F.lit(session)) & (F.col("itemInSession") == F.lit(item)))
    return by_session_item(event_extract(hit, keep_order=True)).select("artist", "song", "length")


SONG_AT_POSITION_SQL = """
WITH rows AS (SELECT * FROM play_log WHERE artist <> ''),
target AS (SELECT sessionId, itemInSession FROM rows ORDER BY ts, sessionId, itemInSession LIMIT 1),
winner AS (
  SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY file_name DESC, line_no DESC) AS rn
  FROM rows)
SELECT w.artist, w.song, w.length FROM winner w JOIN target t USING (sessionId, itemInSession) WHERE w.rn = 1
"""


def session_playlist(spark: SparkSession, data_dir: str, user: str = "42", session: int | None = None) -> DataFrame:
    """Songs of one user's session in play order with the listener's name.

    Without a session, the user's session with the most logged songs is used
    (ties to the smallest session id).
    """
    use_utc(spark)
    log = m.read_log(spark, data_dir).where(F.col("artist") != "")
    if session is None:
        sizes = log.where(F.col("userId") == user).groupBy("sessionId").agg(F.count(F.lit(1)).alias("n"))
        session = sizes.agg(F.min_by("sessionId", F.struct(-F.col("n"), F.col("sessionId")))).first()[0]
    mine = log.where((F.col("sessionId") == F.lit(session)) & (F.col("userId").try_cast("long") == F.lit(user).try_cast("long")))
    picked = by_user_session(event_extract(mine, keep_order=True))
    return picked.select("item_in_session", "artist", "song", "first_name", "last_name").orderBy("item_in_session")


SESSION_PLAYLIST_SQL = """
WITH rows AS (SELECT * FROM play_log WHERE artist <> ''),
target AS (
  SELECT sessionId FROM rows WHERE userId = '42' GROUP BY sessionId ORDER BY count(*) DESC, sessionId LIMIT 1),
winner AS (
  SELECT *, row_number() OVER (PARTITION BY TRY_CAST(userId AS BIGINT), sessionId, itemInSession
                               ORDER BY file_name DESC, line_no DESC) AS rn
  FROM rows)
SELECT w.itemInSession AS item_in_session, w.artist, w.song, w.firstName AS first_name, w.lastName AS last_name
FROM winner w JOIN target t USING (sessionId)
WHERE w.rn = 1 AND TRY_CAST(w.userId AS BIGINT) = 42
ORDER BY item_in_session
"""


def song_listeners(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    """Every user who listened to one title (exact text), one row per user, with their name.

    Without a title, the most logged title is used (ties to the smallest title).
    """
    use_utc(spark)
    log = m.read_log(spark, data_dir).where(F.col("artist") != "")
    if title is None:
        counts = log.where(F.col("song").isNotNull()).groupBy("song").agg(F.count(F.lit(1)).alias("n"))
        title = counts.agg(F.min_by("song", F.struct(-F.col("n"), F.col("song")))).first()[0]
    hit = by_song(event_extract(log.where(F.col("song") == F.lit(title)), keep_order=True))
    return hit.select("user_id", "first_name", "last_name")


SONG_LISTENERS_SQL = """
WITH rows AS (SELECT * FROM play_log WHERE artist <> ''),
target AS (SELECT song FROM rows GROUP BY song ORDER BY count(*) DESC, song LIMIT 1),
winner AS (
  SELECT *, row_number() OVER (PARTITION BY song, TRY_CAST(userId AS BIGINT)
                               ORDER BY file_name DESC, line_no DESC) AS rn
  FROM rows)
SELECT TRY_CAST(w.userId AS BIGINT) AS user_id, w.firstName AS first_name, w.lastName AS last_name
FROM winner w JOIN target t USING (song) WHERE w.rn = 1
"""


def music_query_tables_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the event extract as quoted CSV, then load the three query tables from it.

    Returns the extract read back from the CSV. The extract is written as one
    CSV dataset (a folder of part files written in parallel).
    """
    use_utc(spark)
    out = out_dir or run_dir(spark, "music_query_tables")
    extract = event_extract(m.read_log(spark, data_dir), keep_order=True)
    sink_csv(extract.select(*EXTRACT_COLUMNS), f"{out}/event_extract", quote_all=True, null_value=NULL_MARKER)
    layout_query_table(by_session_item(extract), ["session_id"], ["item_in_session"]) \
        .write.mode("overwrite").parquet(f"{out}/plays_by_session_item")
    layout_query_table(by_user_session(extract), ["user_id", "session_id"], ["item_in_session"]) \
        .write.mode("overwrite").parquet(f"{out}/plays_by_user_session")
    layout_query_table(by_song(extract), ["song"], ["user_id"]) \
        .write.mode("overwrite").parquet(f"{out}/listeners_by_song")
    schema = ("artist string, firstName string, gender string, itemInSession int, lastName string, "
              "length double, level string, location string, sessionId long, song string, userId long")
    return scan_csv_typed(spark, f"{out}/event_extract", schema, null_value=NULL_MARKER)


MUSIC_QUERY_TABLES_LOAD_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song,
       TRY_CAST(userId AS BIGINT) AS userId
FROM play_log WHERE artist <> ''
"""
