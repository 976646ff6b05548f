"""Building blocks of the music star schema.

Inputs are the play log (one row per logged page event, ``ts`` in epoch
milliseconds) and the song catalogue (one row per song record file). A *play*
is a log row whose ``page`` is exactly ``'NextSong'``. Log rows repeated by a
second delivery of the same file share ``(file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import play_key_hash
from starloom.functions.time import calendar_parts, epoch_ms_to_second
from starloom.operators.cleaning import keep_first_per_key
from starloom.operators.keys import key_dense
from starloom.session import cut_lineage
from starloom.sources.tables import read_table

PLAY_PAGE = "NextSong"
LINE_KEY = ["file_name", "line_no"]
# Total order of a user's log rows: event time, then position, then arrival.
EVENT_ORDER = ["ts", "sessionId", "itemInSession", "file_name", "line_no"]
# Load order of rows: the file they arrived in, then their line.
LOAD_ORDER = ["file_name", "line_no"]

LOG_TABLE = "play_log"
CATALOG_TABLE = "song_catalog"

# Fixed schema of a play-log row as delivered, with its file and line.
LOG_SCHEMA = (
    "file_name string, line_no long, artist string, auth string, firstName string, gender string, "
    "itemInSession int, lastName string, length double, level string, location string, method string, "
    "page string, registration long, sessionId long, song string, status int, ts long, userAgent string, "
    "userId string"
)

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
SONGS_IN_A_PART = 64
KEY_BUCKETS = 4096


def read_log(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, LOG_TABLE, columns)


def read_catalog(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, CATALOG_TABLE, columns)


def plays(log: DataFrame) -> DataFrame:
    """Log rows that record a song being played."""
    return log.where(F.col("page") == PLAY_PAGE)


def unique_lines(log: DataFrame, lines_together: int | None = None, parts: int | None = None) -> DataFrame:
    """Each (file_name, line_no) once: drops rows repeated by a second delivery of a file.

    Few lines repeat, so rows are dealt out before they are compared; comparing
    them first would sort the whole log twice. ``lines_together`` keeps so many
    neighbouring lines of a file in one task. ``parts`` sets the number of tasks.
    """
    if lines_together is None:
        return log.repartition(*filter(None, [parts]), *LINE_KEY).dropDuplicates(LINE_KEY)
    blocks = log.withColumn("_block", F.floor(F.col("line_no") / lines_together))
    return blocks.repartition("file_name", "_block").dropDuplicates(["file_name", "_block", "line_no"]).drop("_block")


def start_second(ts: Column | str = "ts") -> Column:
    """Play start: epoch milliseconds cut to the whole second, as a UTC timestamp."""
    return epoch_ms_to_second(ts)


def in_folder(prefix: str) -> Column:
    """Log rows whose file name starts with ``prefix`` (case-sensitive)."""
    return F.col("file_name").startswith(prefix)


def month_prefix(year: int, month: int) -> str:
    """File-name prefix of one month of log files."""
    return f"log_data/{year:04d}/{month:02d}/"


# ---------------------------------------------------------------- dimensions

def song_dimension(catalog: DataFrame) -> DataFrame:
    """One row per song_id, from its first record in file_name order."""
    rows = catalog.select("song_id", "title", "artist_id", "year", "duration", "file_name")
    return keep_first_per_key(rows, ["song_id"], ["file_name"]).drop("file_name")


def artist_dimension(catalog: DataFrame) -> DataFrame:
    """One row per artist_id: the first name seen and the last location seen (file_name order)."""
    return catalog.groupBy("artist_id").agg(
        F.min_by("artist_name", "file_name").alias("name"),
        F.max_by(F.struct(F.col("artist_location").alias("location"),
                          F.col("artist_latitude").alias("latitude"),
                          F.col("artist_longitude").alias("longitude")), "file_name").alias("_last"),
    ).select("artist_id", "name", "_last.location", "_last.latitude", "_last.longitude")


def user_dimension_from_plays(play_rows: DataFrame) -> DataFrame:
    """One row per userId of ``play_rows``: names and gender from the earliest play, level from the latest.

    A keyed aggregation with partial aggregation before the shuffle, so a user
    who writes a large share of the log costs one row per task.
    """
    order = F.struct(*[F.col(c) for c in EVENT_ORDER])
    return play_rows.groupBy(F.col("userId").alias("user_id")).agg(
        F.min_by(F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                          "gender"), order).alias("_first"),
        F.max_by("level", order).alias("level"),
    ).select("user_id", "_first.first_name", "_first.last_name", "_first.gender", "level")


def time_dimension_from(start_times: DataFrame, first_day: str = "monday") -> DataFrame:
    """One row per distinct ``start_time`` with hour, day, ISO week, month, year and weekday."""
    distinct = start_times.select("start_time").distinct()
    parts = calendar_parts("start_time", first_day)
    return distinct.select("start_time", *[v.alias(k) for k, v in parts.items()])


def distinct_songs(catalog: DataFrame) -> DataFrame:
    return catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


def distinct_artists(catalog: DataFrame) -> DataFrame:
    return catalog.select("artist_id", F.col("artist_name").alias("name"),
                          F.col("artist_location").alias("location"),
                          F.col("artist_latitude").alias("latitude"),
                          F.col("artist_longitude").alias("longitude")).distinct()


def distinct_users(play_rows: DataFrame) -> DataFrame:
    return play_rows.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                            F.col("lastName").alias("last_name"), "gender", "level").distinct()


# ---------------------------------------------------------------- song matching

def catalog_match_keys(catalog: DataFrame) -> DataFrame:
    """Distinct (title, artist_name, song_id, artist_id) rows: what a play can match."""
    return catalog.select("title", "artist_name", "song_id", "artist_id").distinct()


def named_matches(catalog: DataFrame) -> DataFrame:
    """Match key (title, artist_name) → display names of the matched song and artist ids.

    The display title is that of the song_id's first record and the display
    artist name that of the artist_id's first record. One row per distinct
    (match key, display names): catalogue-sized, never play-sized.
    """
    songs = song_dimension(catalog).select("song_id", F.col("title").alias("song_title"))
    artists = artist_dimension(catalog).select("artist_id", F.col("name").alias("artist_label"))
    return (catalog_match_keys(catalog).join(songs, "song_id").join(artists, "artist_id")
            .select("title", "artist_name", "song_id", "artist_id", "song_title", "artist_label"))


def _names_match(left: DataFrame, right: DataFrame) -> Column:
    return (left["song"] == right["title"]) & (left["artist"] == right["artist_name"])


def matched_plays(play_rows: DataFrame, catalog: DataFrame, with_duration: bool = False) -> DataFrame:
    """Plays joined to each distinct (title, artist name, song id, artist id) with the same text.

    ``with_duration`` also requires the duration to equal the play's length
    exactly. Unmatched plays drop out; a play matching two songs gives two
    rows. Records repeated under another file name add nothing, which makes
    no difference to distinct rows and distinct counts built on top.
    """
    cols = ["title", "artist_name", "song_id", "artist_id"] + (["duration"] if with_duration else [])
    keys = catalog.select(*cols).distinct()
    cond = _names_match(play_rows, keys)
    if with_duration:
        cond = cond & (play_rows["length"] == keys["duration"])
    return play_rows.join(keys, cond, "inner").drop(*[c for c in cols if c not in ("song_id", "artist_id")])


def rounded_duration(c: Column | str) -> Column:
    """A duration rounded half up to a whole number, as the scheduled load compares them."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 0).cast("decimal(18,0)")


def plays_left_rounded(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays left-joined to catalogue records on title, artist name and whole-number duration.

    One row per matching record, or one row with NULL ids when none matches.
    """
    keys = catalog.select("title", "artist_name", rounded_duration("duration").alias("_dur"), "song_id", "artist_id")
    p = play_rows.withColumn("_len", rounded_duration("length"))
    cond = _names_match(p, keys) & (p["_len"] == keys["_dur"])
    return p.join(keys, cond, "left").drop("title", "artist_name", "_dur", "_len")


def fact_columns(matched: DataFrame, start: Column | None = None) -> list[Column]:
    """The songplay columns over matched plays."""
    return [
        (start if start is not None else start_second()).alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def distinct_plays(play_rows: DataFrame) -> DataFrame:
    """What the fact tells of a play, with its song and artist text: each distinct row once."""
    named = play_rows.where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    return named.select(start_second().alias("start_time"), F.col("userId").alias("user_id"), "level",
                        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
                        "song", "artist").distinct()


def _own_and_shared_ids(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match keys whose ids one (title, artist name) leads to, and those whose ids several lead to.

    Only shared ids can give a fact row twice. They are rare, so they are
    stored apart, where their size can be told before a join.
    """
    names = F.count(F.lit(1)).over(Window.partitionBy("song_id", "artist_id"))
    keys = cut_lineage(catalog_match_keys(catalog).withColumn("_names", names))
    return keys.where("_names = 1").drop("_names"), cut_lineage(keys.where("_names > 1").drop("_names"))


def _matched_rows(once: DataFrame, ids: DataFrame, key: Column | None = None) -> DataFrame:
    """Fact rows of distinct plays and match keys, with ``key`` before them if given.

    A title can stand for hundreds of songs, and popular ones do. The plays of
    such a title are dealt over several parts, each with all its songs, so that
    no task makes all the rows of a title.
    """
    parts = ids.groupBy("title", "artist_name").agg(F.ceil(F.count(F.lit(1)) / SONGS_IN_A_PART).cast("int").alias("parts"))
    songs = ids.join(parts, ["title", "artist_name"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    crowded = parts.where("parts > 1").select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "parts")
    # At most one row for every SONGS_IN_A_PART records of the catalogue.
    dealt = once.join(F.broadcast(crowded), ["song", "artist"], "left").withColumn(
        "part", F.pmod(F.xxhash64("start_time", "session_id", "user_id"), F.coalesce("parts", F.lit(1))).cast("int"))
    matched = dealt.join(songs, _names_match(dealt, songs) & (dealt["part"] == songs["part"]))
    return matched.select(*([] if key is None else [key]), *FACT_COLUMNS)


def warehouse_fact(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct songplay rows of plays matched on title and artist name (unmatched plays dropped).

    There can be many times more rows than plays. Plays and match keys are made
    distinct before they meet, so that the rows needn't be compared, except
    those with ids that several names lead to.
    """
    once = distinct_plays(plays(log))
    own, shared = _own_and_shared_ids(catalog)
    return _matched_rows(once, own).union(_matched_rows(once, shared).distinct())


def numbered_warehouse_fact(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """``warehouse_fact`` with ``songplay_id``, which numbers its rows from 0 without gaps.

    Each play reserves as many numbers as its title has songs, before the rows
    are made. So they needn't be stored to be counted.
    """
    own, shared = _own_and_shared_ids(catalog)
    once = distinct_plays(plays(log))
    songs = own.groupBy("title", "artist_name").agg(F.count(F.lit(1)).alias("_songs"))
    sized = once.join(songs, _names_match(once, songs)).select(*once.columns, "_songs")
    sized = cut_lineage(sized.withColumn("_bucket", F.pmod(F.xxhash64(*once.columns), F.lit(KEY_BUCKETS))))
    buckets = sized.groupBy("_bucket").agg(F.sum("_songs").alias("_rows"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row a bucket
    buckets = cut_lineage(buckets.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))))
    inside = Window.partitionBy("_bucket").orderBy(*once.columns).rowsBetween(Window.unboundedPreceding, -1)
    reserved = sized.withColumn("_inside", F.coalesce(F.sum("_songs").over(inside), F.lit(0))).join(F.broadcast(buckets), "_bucket")
    reserved = reserved.select(*once.columns, (F.col("_before") + F.col("_inside")).alias("_first"))
    place = F.row_number().over(Window.partitionBy("title", "artist_name").orderBy("song_id", "artist_id")) - 1
    rows = _matched_rows(reserved, own.withColumn("_place", place), (F.col("_first") + F.col("_place")).alias("songplay_id"))
    total = buckets.agg(F.sum("_rows")).first()[0] or 0
    return rows.union(key_dense(_matched_rows(once, shared).distinct(), "songplay_id", total))


def warehouse_fact_counts(log: DataFrame, catalog: DataFrame, by_play: list[Column | str] = (),
                          by_song: list[str] = ()) -> DataFrame:
    """How many rows ``warehouse_fact`` has (``fact_rows``), by columns of its plays and by song or artist id.

    Plays and songs of a name are counted apart and multiplied, so the rows are
    not made, except those with ids that several names lead to.
    """
    once = distinct_plays(plays(log))
    own, shared = _own_and_shared_ids(catalog)
    played = once.groupBy(*by_play, F.col("song").alias("_song"), F.col("artist").alias("_artist")).agg(F.count(F.lit(1)).alias("_plays"))
    songs = own.groupBy("title", "artist_name", *by_song).agg(F.count(F.lit(1)).alias("_songs"))
    single = played.join(songs, (played["_song"] == songs["title"]) & (played["_artist"] == songs["artist_name"])).drop(
        "_song", "_artist", "title", "artist_name")
    by = [c for c in single.columns if c not in ("_plays", "_songs")]
    several = _matched_rows(once, shared).distinct().select(*by_play, *by_song, F.lit(1).alias("fact_rows"))
    counts = single.select(*by, (F.col("_plays") * F.col("_songs")).alias("fact_rows")).union(several)
    return counts.groupBy(*by).agg(F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"))


def hashed_fact(play_rows: DataFrame, catalog: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every play left-joined on whole-number duration, keyed by md5 of session and start second.

    The key can repeat (same session and second, or two matching records).
    ``extra`` columns of the plays are carried along.
    """
    extra = extra or []
    joined = plays_left_rounded(play_rows, catalog)
    start = start_second()
    return joined.select(play_key_hash("sessionId", start).alias("songplay_id"), *fact_columns(joined, start),
                         *[F.col(c) for c in extra])
