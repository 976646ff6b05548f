"""Music load jobs: row-store, warehouse, lake, scheduled period loads, backfill and keyed merges.

Jobs write their tables below an output folder (by default a fresh folder
under the session's shared checkpoint folder) and return the main table as
read back. A merged table is always written to a new folder and never over a
path its own plan still reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from starloom.operators.keys import key_sequence, next_key_start
from starloom.operators.merge import merge_insert_ignore, merge_update_columns
from starloom.operators.quality import check_not_empty
from starloom.plans.music import model as m
from starloom.plans.music.logs import file_date, stage_period
from starloom.session import cut_lineage, run_dir, use_utc
from starloom.sources.files import check_format
from starloom.sources.sinks import check_load_mode, read_if_there, replace_partitioned, sink_parquet, sink_partitioned
from starloom.sources.tables import table_path

NOVEMBER = m.month_prefix(2018, 11)
DECEMBER = m.month_prefix(2018, 12)
PERIODS = [(2018, 11), (2018, 12)]


def hash_key_order() -> list:
    """The order that picks one of several new rows sharing a hashed key.

    Lowest item in session first, then a matched song (lowest id, unmatched
    last), then file and line.
    """
    return [F.col("itemInSession"), F.col("song_id").isNull(), F.col("song_id"), F.col("file_name"),
            F.col("line_no")]


HASHED_COLUMNS = ["songplay_id"] + m.FACT_COLUMNS

# What the loads need of a play; the log's other columns are not moved.
PLAY_COLUMNS = ["file_name", "line_no", "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                "location", "sessionId", "song", "ts", "userAgent", "userId"]


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- row store

def rowstore_fact(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """One fact row per play in load order, serial keys from 1, song matched on title and artist (lowest id)."""
    return rowstore_fact_from_plays(m.unique_lines(m.plays(log)), catalog)


def rowstore_rows(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows in no order and without keys, from plays with one row per (file, line)."""
    lookup = (catalog.groupBy("title", "artist_name")
              .agg(F.min_by(F.struct("song_id", "artist_id"), "song_id").alias("_m"))
              .select("title", "artist_name", "_m.song_id", "_m.artist_id"))
    joined = rows.join(lookup, (rows["song"] == lookup["title"]) & (rows["artist"] == lookup["artist_name"]), "left")
    return joined.select(*m.fact_columns(joined, F.timestamp_millis("ts")), "file_name", "line_no")


def rowstore_fact_from_plays(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """``rowstore_fact`` over plays already reduced to one row per (file, line)."""
    keyed = key_sequence(rowstore_rows(rows, catalog), [F.col("file_name"), F.col("line_no")], key="songplay_id", start=1)
    return keyed.select("songplay_id", *m.FACT_COLUMNS)


def music_rowstore_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load songs, artists, users, time and the songplay fact as keyed upserts in file order."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "music_rowstore")
    log, cat = m.read_log(spark, data_dir), m.read_catalog(spark, data_dir)
    # Users, time and the fact all read the plays; kept for this run only.
    plays = m.unique_lines(m.plays(log).select(*PLAY_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    _write(m.song_dimension(cat), f"{out}/songs")
    _write(m.artist_dimension(cat), f"{out}/artists")
    users = merge_update_columns(
        None, plays.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                           F.col("lastName").alias("last_name"), "gender", "level", *m.LOAD_ORDER),
        ["user_id"], ["level"], m.LOAD_ORDER)
    _write(users.select("user_id", "first_name", "last_name", "gender", "level"), f"{out}/users")
    _write(m.time_dimension_from(plays.select(F.timestamp_millis("ts").alias("start_time"))), f"{out}/time")
    fact = _write(rowstore_fact_from_plays(plays, cat), f"{out}/songplays")
    plays.unpersist()
    return fact


MUSIC_ROWSTORE_LOAD_SQL = """
WITH p AS (SELECT DISTINCT ON (file_name, line_no) * FROM play_log WHERE page = 'NextSong'),
lk AS (
  SELECT title, artist_name, song_id, artist_id FROM (
    SELECT *, row_number() OVER (PARTITION BY title, artist_name ORDER BY song_id) AS rn FROM song_catalog)
  WHERE rn = 1)
SELECT row_number() OVER (ORDER BY p.file_name, p.line_no) AS songplay_id, make_timestamp(p.ts * 1000) AS start_time,
       p.userId AS user_id, p.level, lk.song_id, lk.artist_id, p.sessionId AS session_id, p.location,
       p.userAgent AS user_agent
FROM p LEFT JOIN lk ON lk.title = p.song AND lk.artist_name = p.artist
"""


# ---------------------------------------------------------------- warehouse

def music_warehouse_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage both inputs, write distinct dimensions and the matched-only fact keyed from 0."""
    from starloom.plans.music.dimensions import warehouse_tables

    use_utc(spark)
    out = out_dir or run_dir(spark, "music_warehouse")
    staged_log = _write(m.read_log(spark, data_dir), f"{out}/staging_events")
    staged_cat = _write(m.read_catalog(spark, data_dir), f"{out}/staging_songs")
    tables = warehouse_tables(staged_log, staged_cat)
    for name in ("users", "songs", "artists", "time"):
        _write(tables[name], f"{out}/{name}")
    return _write(m.numbered_warehouse_fact(staged_log, staged_cat), f"{out}/songplays")


# The fact without songplay_id, which numbers the rows in any order.
MUSIC_WAREHOUSE_LOAD_SQL = """
SELECT DISTINCT make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.userId AS user_id, p.level,
       c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM play_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
WHERE p.page = 'NextSong'
"""


# ---------------------------------------------------------------- lake

def lake_fact(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays that match a song on title, artist and exact duration."""
    matched = m.matched_plays(play_rows, catalog, with_duration=True)
    return matched.select(*m.fact_columns(matched)).distinct()


def music_lake_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the star as partitioned Parquet folders; the fact holds distinct plays matching songs exactly."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "music_lake")
    log, cat = m.read_log(spark, data_dir), m.read_catalog(spark, data_dir)
    plays = m.plays(log)
    songs = m.distinct_songs(cat)
    songs.hint("rebalance", "year", "artist_id").write.mode("overwrite").partitionBy("year", "artist_id") \
        .parquet(f"{out}/songs")
    _write(m.distinct_artists(cat), f"{out}/artists")
    _write(m.distinct_users(plays), f"{out}/users")
    time = m.time_dimension_from(plays.select(m.start_second().alias("start_time")), "monday")
    (time.hint("rebalance", "year", "month").write.mode("overwrite").partitionBy("year", "month")
     .parquet(f"{out}/time"))
    fact = lake_fact(plays, cat)
    fact = fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    back = replace_partitioned(fact, f"{out}/songplays", ["year", "month"])
    return back.select(*m.FACT_COLUMNS, F.col("year").cast("int").alias("year"),
                       F.col("month").cast("int").alias("month"))


MUSIC_LAKE_LOAD_SQL = """
SELECT DISTINCT make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.userId AS user_id, p.level, c.song_id,
       c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(make_timestamp((p.ts // 1000) * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp((p.ts // 1000) * 1000000)) AS INTEGER) AS month
FROM play_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.page = 'NextSong'
"""


# ---------------------------------------------------------------- hashed fact

def songplays_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play (once per line), left-joined on whole-number duration, keyed by md5 of session and second."""
    use_utc(spark)
    plays = m.unique_lines(m.plays(m.read_log(spark, data_dir)))
    return m.hashed_fact(plays, m.read_catalog(spark, data_dir))


_HASHED_ROWS_CTE = """
p AS (SELECT DISTINCT ON (file_name, line_no) * FROM play_log WHERE page = 'NextSong'),
j AS (
  SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S'))
           AS songplay_id,
         make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.userId AS user_id, p.level, c.song_id,
         c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
         p.itemInSession, p.file_name, p.line_no
  FROM p LEFT JOIN song_catalog c
    ON p.song = c.title AND p.artist = c.artist_name AND round(p.length) = round(c.duration))"""

SONGPLAYS_HASHED_SQL = "WITH" + _HASHED_ROWS_CTE + """
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM j
"""


def hashed_rows(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hashed fact rows with the columns that decide which row wins a key."""
    return m.hashed_fact(plays, catalog, extra=["itemInSession", "file_name", "line_no"])


def merge_hashed(target: DataFrame | None, rows: DataFrame, columns: list[str] = HASHED_COLUMNS) -> DataFrame:
    """Insert-or-ignore by hashed key: keys in the target keep their row; among new rows the first wins.

    Only ``columns`` of the winning rows are carried along.
    """
    return merge_insert_ignore(target, rows, ["songplay_id"], hash_key_order(), columns).select(*columns)


# ---------------------------------------------------------------- scheduled loads

class PeriodStore:
    """Folder of the scheduled music load: staging, fact, users and refreshed dimensions.

    Tables are found from the folder alone, so runs in different processes
    carry on from each other. The fact grows by appended files. Users are
    written as numbered versions, of which the latest counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.written: dict[str, int] = {}  # rows that this object has last written to each table

    def _write(self, table: str, df: DataFrame, path: str, mode: str) -> DataFrame:
        """Write rows, counting them on the way, and return all that the folder then holds."""
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
        self.written[table] = seen.get["rows"]
        return self.spark.read.parquet(path)

    def _version(self) -> int:
        versions = read_if_there(self.spark, f"{self.root}/users")
        return 0 if versions is None else versions.agg(F.max("version")).first()[0] or 0

    def read(self, table: str) -> DataFrame | None:
        """The table as stored, or None before its first load."""
        return read_if_there(self.spark, f"{self.root}/{table}" + (f"/version={self._version()}" if table == "users" else ""))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Write the table anew and return it."""
        path = f"{self.root}/{table}" + (f"/version={self._version() + 1}" if table == "users" else "")
        return self._write(table, df, path, "overwrite")

    def append_new(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Add the rows whose key the table lacks; files written by earlier loads stay as they are."""
        stored = self.read(table)
        new = df if stored is None else df.join(stored.select(key), key, "left_anti").select(*df.columns)
        return self._write(table, new, f"{self.root}/{table}", "append")


def merge_users(target: DataFrame | None, plays: DataFrame) -> DataFrame:
    """Users merged by userId: names and gender of the earliest play, level of the latest (event order).

    The stored ``_first`` and ``_last`` orders travel with each user, so a
    late or replayed row can never undo a newer level.
    """
    order = F.struct(*[F.col(c) for c in m.EVENT_ORDER])
    batch = plays.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level",
                         order.alias("_first"), order.alias("_last"))
    rows = batch if target is None else target.select(*batch.columns).unionByName(batch)
    return rows.groupBy("user_id").agg(
        F.min_by(F.struct("first_name", "last_name", "gender"), "_first").alias("_n"),
        F.max_by("level", "_last").alias("level"), F.min("_first").alias("_first"), F.max("_last").alias("_last"),
    ).select("user_id", "_n.first_name", "_n.last_name", "_n.gender", "level", "_first", "_last")


def load_period(store: PeriodStore, log_path: str, catalog: DataFrame, year: int, month: int,
                fmt: str = "parquet", mode: str = "append", fail_on_empty: bool = True) -> DataFrame:
    """One scheduled run: stage a month of log files, add to the fact, merge users, refresh the rest, check.

    ``append`` and ``staged_append`` keep the fact's rows and add new keys.
    ``truncate_insert`` replaces the fact by this period's rows.
    Format and load mode are validated before any table changes. Raises when
    a dimension ends up empty, unless ``fail_on_empty`` is off.
    """
    check_format(fmt)
    check_load_mode(mode)
    spark = store.spark
    schema = None if fmt == "parquet" else m.LOG_SCHEMA
    staged = stage_period(spark, log_path, fmt, m.month_prefix(year, month), f"{store.root}/staging_events", schema)
    store.replace("staging_songs", catalog)
    # Both merges keep one row a key, so lines of a second delivery need not be dropped before them.
    plays = m.plays(staged)
    rows = merge_hashed(None, hashed_rows(plays, catalog))
    fact = store.replace("songplays", rows) if mode == "truncate_insert" else store.append_new("songplays", rows, "songplay_id")
    users = store.replace("users", merge_users(store.read("users"), plays))
    songs = store.replace("songs", m.song_dimension(catalog))
    artists = store.replace("artists", m.artist_dimension(catalog))
    time = store.replace("time", m.time_dimension_from(fact.select("start_time"), "sunday"))
    checks = [check_not_empty(df, name) for name, df in
              (("users", users), ("songs", songs), ("artists", artists), ("time", time))]
    report = checks[0]
    for c in checks[1:]:
        report = report.unionByName(c)
    failed = report.where(~F.col("passed")).collect() if fail_on_empty else []
    if failed:
        raise RuntimeError("empty dimension tables: " + ", ".join(r.table_name for r in failed))
    return fact


def run_periods(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                fail_on_empty: bool = True) -> PeriodStore:
    """Run the scheduled load for each period in turn; returns the store holding the tables."""
    use_utc(spark)
    store = PeriodStore(spark, out_dir or run_dir(spark, "music_periods"))
    catalog = m.read_catalog(spark, data_dir)
    for year, month in PERIODS:
        load_period(store, table_path(data_dir, m.LOG_TABLE), catalog, year, month, fail_on_empty=fail_on_empty)
    return store


def music_period_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scheduled load of November, then December: the hashed-key fact after both runs."""
    return run_periods(spark, data_dir, out_dir).read("songplays")


MUSIC_PERIOD_LOAD_SQL = "WITH" + _HASHED_ROWS_CTE + """,
k AS (
  SELECT *, row_number() OVER (
    PARTITION BY songplay_id
    ORDER BY CASE WHEN starts_with(file_name, 'log_data/2018/11/') THEN 0 ELSE 1 END,
             itemInSession, song_id NULLS LAST, file_name, line_no) AS rn
  FROM j WHERE starts_with(file_name, 'log_data/2018/11/') OR starts_with(file_name, 'log_data/2018/12/'))
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM k WHERE rn = 1
"""


LEDGER_RUNS = ((2018, 11, "append"), (2018, 12, "append"), (2018, 12, "append"), (2018, 12, "truncate_insert"))


def music_load_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each of four scheduled runs changed: November, December, December again, then December alone.

    Each run opens the store anew and finds the tables in its folder, as a run in
    another process would.
    """
    use_utc(spark)
    root, catalog, ledger = out_dir or run_dir(spark, "music_ledger"), m.read_catalog(spark, data_dir), []
    for run, (year, month, mode) in enumerate(LEDGER_RUNS, 1):
        store = PeriodStore(spark, root)
        before = store.read("songplays")
        rows_before = 0 if before is None else before.count()
        fact = load_period(store, table_path(data_dir, m.LOG_TABLE), catalog, year, month, mode=mode, fail_on_empty=False)
        after = fact.agg(F.count("*").alias("rows"), F.count("song_id").alias("matched")).first()
        ledger.append((run, f"{year}-{month:02d}", mode, store.read("staging_events").count(), rows_before,
                       store.written["songplays"], after["rows"], after["matched"], store.read("users").count()))
    return spark.createDataFrame(ledger, "run int, period string, load_mode string, staged_rows long, rows_before long, "
                                         "rows_written long, rows_after long, matched_after long, users_after long")


MUSIC_LOAD_LEDGER_SQL = "WITH" + _HASHED_ROWS_CTE + """,
runs(run, period, load_mode, since) AS (
  VALUES (1, '2018-11', 'append', '2018-11'), (2, '2018-12', 'append', '2018-11'), (3, '2018-12', 'append', '2018-11'),
         (4, '2018-12', 'truncate_insert', '2018-12')),
d AS (SELECT *, replace(file_name[10:16], '/', '-') AS month FROM j WHERE starts_with(file_name, 'log_data/')),
w AS (
  SELECT run, song_id, row_number() OVER (PARTITION BY run, songplay_id
                                          ORDER BY month, itemInSession, song_id NULLS LAST, file_name, line_no) AS rn
  FROM d JOIN runs ON month BETWEEN since AND period),
f AS (SELECT run, count(*) AS n, count(song_id) AS matched FROM w WHERE rn = 1 GROUP BY run),
u AS (SELECT run, count(DISTINCT user_id) AS users FROM d JOIN runs ON month BETWEEN '2018-11' AND period GROUP BY run),
s AS (SELECT run, count(*) AS staged FROM play_log JOIN runs ON starts_with(file_name, 'log_data/' || replace(period, '-', '/') || '/')
      GROUP BY run)
SELECT CAST(run AS INTEGER) AS run, period, load_mode, staged, coalesce(lag(n) OVER (ORDER BY run), 0) AS rows_before,
       CASE load_mode WHEN 'append' THEN n - coalesce(lag(n) OVER (ORDER BY run), 0) ELSE n END AS rows_written,
       n AS rows_after, matched AS matched_after, users AS users_after
FROM runs JOIN f USING (run) JOIN u USING (run) JOIN s USING (run)
"""


def dimensions_not_empty_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the scheduled load of both months: each dimension's row count and whether it has rows.

    The check reports an empty table as not passed; it does not raise.
    """
    store = run_periods(spark, data_dir, fail_on_empty=False)
    parts = [check_not_empty(store.read(t), t) for t in ("users", "songs", "artists", "time")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DIMENSIONS_NOT_EMPTY_CHECK_SQL = """
WITH p AS (
  SELECT * FROM play_log WHERE page = 'NextSong'
    AND (starts_with(file_name, 'log_data/2018/11/') OR starts_with(file_name, 'log_data/2018/12/'))),
counts AS (
  SELECT 'users' AS table_name, count(DISTINCT userId) AS row_count FROM p
  UNION ALL SELECT 'songs', count(DISTINCT song_id) FROM song_catalog
  UNION ALL SELECT 'artists', count(DISTINCT artist_id) FROM song_catalog
  UNION ALL SELECT 'time', count(DISTINCT (ts // 1000)) FROM p)
SELECT table_name, row_count, row_count > 0 AS passed FROM counts
"""


# ---------------------------------------------------------------- backfill

def _in_range(first: str, last: str):
    d = F.col("load_date")
    return (d >= F.lit(dt.date.fromisoformat(first))) & (d <= F.lit(dt.date.fromisoformat(last)))


def backfill(spark: SparkSession, fact_path: str, rows: DataFrame, first: str, last: str) -> None:
    """Rebuild the load_date partitions in [first, last] of a hashed fact from ``rows``; others stay untouched.

    New rows are merged by key among themselves; a key already held by a
    partition outside the range keeps that row. A date in the range whose
    rebuild has no rows ends up empty.
    """
    stored = spark.read.parquet(fact_path)
    dates = [r[0] for r in stored.where(_in_range(first, last)).select(F.col("load_date").cast("string")).distinct().collect()]
    existing = stored.where(~_in_range(first, last)).select("songplay_id").distinct()
    existing = cut_lineage(existing)
    fresh = merge_hashed(None, rows.where(_in_range(first, last)), [*HASHED_COLUMNS, "load_date"])
    fresh = cut_lineage(fresh.join(existing, "songplay_id", "left_anti"))
    rebuilt = {r[0] for r in fresh.select(F.col("load_date").cast("string")).distinct().collect()}
    sink_partitioned(fresh, fact_path, ["load_date"], dynamic=True)
    for date in sorted(set(dates) - rebuilt):  # at most one a day of the range
        sink_parquet(fresh.drop("load_date").limit(0), f"{fact_path}/load_date={date}")


def music_backfill(spark: SparkSession, data_dir: str, first: str = "2018-11-10", last: str = "2018-11-20",
                   out_dir: str | None = None) -> DataFrame:
    """Build the hashed fact from files dated outside [first, last], then backfill that range."""
    use_utc(spark)
    out = out_dir or run_dir(spark, "music_backfill")
    plays = m.unique_lines(m.plays(m.read_log(spark, data_dir))).withColumn("load_date", file_date())
    rows = m.hashed_fact(plays, m.read_catalog(spark, data_dir),
                         extra=["itemInSession", "file_name", "line_no", "load_date"])
    rows = cut_lineage(rows)
    outside = merge_hashed(None, rows.where(~_in_range(first, last)), [*HASHED_COLUMNS, "load_date"])
    fact_path = f"{out}/songplays"
    replace_partitioned(outside, fact_path, ["load_date"])
    backfill(spark, fact_path, rows, first, last)
    back = spark.read.parquet(fact_path)
    return back.select(*HASHED_COLUMNS, F.col("load_date").cast("date").alias("load_date"))


MUSIC_BACKFILL_SQL = "WITH" + _HASHED_ROWS_CTE + """,
d AS (
  SELECT *, CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})-events', 1) AS DATE) AS load_date FROM j),
ranked AS (
  SELECT *, (load_date BETWEEN DATE '2018-11-10' AND DATE '2018-11-20') AS inside,
         row_number() OVER (
           PARTITION BY songplay_id, (load_date BETWEEN DATE '2018-11-10' AND DATE '2018-11-20')
           ORDER BY itemInSession, song_id NULLS LAST, file_name, line_no) AS rn
  FROM d),
outside AS (SELECT * FROM ranked WHERE NOT inside AND rn = 1),
fresh AS (
  SELECT * FROM ranked
  WHERE inside AND rn = 1 AND songplay_id NOT IN (SELECT songplay_id FROM outside))
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, load_date
FROM outside
UNION ALL
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, load_date
FROM fresh
"""


# ---------------------------------------------------------------- keys and merges across two loads

def songplay_sequence_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys for plays over two loads (November files, then December files), continuing across them."""
    use_utc(spark)
    plays = m.unique_lines(m.plays(m.read_log(spark, data_dir))).select(*m.EVENT_ORDER)
    order = [F.col(c) for c in m.EVENT_ORDER]
    first = cut_lineage(key_sequence(plays.where(m.in_folder(NOVEMBER)), order, key="songplay_id", start=1))
    second = key_sequence(plays.where(m.in_folder(DECEMBER)), order, key="songplay_id",
                          start=next_key_start(first, "songplay_id"))
    return first.unionByName(second).select("songplay_id", "file_name", "line_no")


SONGPLAY_SEQUENCE_KEYS_SQL = """
WITH p AS (SELECT DISTINCT ON (file_name, line_no) * FROM play_log WHERE page = 'NextSong'),
q AS (
  SELECT *, CASE WHEN starts_with(file_name, 'log_data/2018/11/') THEN 0 ELSE 1 END AS load FROM p
  WHERE starts_with(file_name, 'log_data/2018/11/') OR starts_with(file_name, 'log_data/2018/12/'))
SELECT row_number() OVER (ORDER BY load, ts, sessionId, itemInSession, file_name, line_no) AS songplay_id,
       file_name, line_no
FROM q
"""


def _user_rows(plays: DataFrame) -> DataFrame:
    return plays.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", "level", *m.LOAD_ORDER)


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge December's plays into the user table built from November's: names kept, level from the last row."""
    use_utc(spark)
    plays = m.plays(m.read_log(spark, data_dir))
    target = merge_update_columns(None, _user_rows(plays.where(m.in_folder(NOVEMBER))), ["user_id"], ["level"],
                                  m.LOAD_ORDER)
    target = cut_lineage(target)
    merged = merge_update_columns(target, _user_rows(plays.where(m.in_folder(DECEMBER))), ["user_id"], ["level"],
                                  m.LOAD_ORDER)
    return merged.select("user_id", "first_name", "last_name", "gender", "level")


USERS_UPSERT_SQL = """
WITH p AS (
  SELECT * FROM play_log WHERE page = 'NextSong'
    AND (starts_with(file_name, 'log_data/2018/11/') OR starts_with(file_name, 'log_data/2018/12/'))),
r AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY file_name, line_no) AS f,
            row_number() OVER (PARTITION BY userId ORDER BY file_name DESC, line_no DESC) AS l
  FROM p)
SELECT a.userId AS user_id, a.firstName AS first_name, a.lastName AS last_name, a.gender, b.level
FROM r a JOIN r b ON a.userId = b.userId AND b.l = 1
WHERE a.f = 1
"""


def songplay_orphan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact user ids missing from a user table reloaded from December's files only, with their play counts."""
    use_utc(spark)
    plays = m.unique_lines(m.plays(m.read_log(spark, data_dir)))
    users = plays.where(F.col("userId").isNotNull()).groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(m.in_folder(DECEMBER)).alias("_reloaded"))
    return users.where(F.col("_reloaded") == 0).drop("_reloaded")


SONGPLAY_ORPHAN_USERS_SQL = """
WITH p AS (SELECT DISTINCT ON (file_name, line_no) * FROM play_log WHERE page = 'NextSong'),
u AS (SELECT DISTINCT userId FROM p WHERE starts_with(file_name, 'log_data/2018/12/'))
SELECT userId AS user_id, count(*) AS fact_rows FROM p
WHERE userId IS NOT NULL AND userId NOT IN (SELECT userId FROM u)
GROUP BY userId
"""
