"""What belongs together: catalogue songs that are one recording, songs heard together, songs that listeners skip,
and misspelled plays with the song that was meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.operators.keys import key_sequence
from starloom.plans.music import model as m
from starloom.plans.music.reports import unmatched_plays
from starloom.session import cut_lineage, use_utc

SAME_RECORDING_SECONDS = 2.0
SUGGESTIONS = 10
SONGS_IN_A_PART = 200
PAIRS_IN_A_TASK = 4_000_000
SKIP_SECONDS = 1.0


def _plain(name: str) -> Column:
    """Text without outer spaces, in lower case, with single spaces."""
    return F.lower(F.trim(F.regexp_replace(name, " +", " ")))


def song_master_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master id per recording, for every song id of the catalogue.

    Records are one recording if they share a song id, or title and artist with
    durations at most two seconds apart, and so on from record to record. Equal
    titles are sorted by duration, so that each duration meets only the next one:
    a gap of more than two seconds starts another recording.
    """
    songs = m.read_catalog(spark, data_dir)
    named = songs.select("song_id", _plain("title").alias("title"), _plain("artist_name").alias("artist"), "duration")
    lengths = named.groupBy("title", "artist", "duration").agg(F.min("song_id").alias("first"), F.max("song_id").alias("last"))
    order = Window.partitionBy("title", "artist").orderBy("duration")
    gap = F.round(F.col("duration") - F.lag("duration").over(order), 5)
    near = lengths.withColumn("near", F.when(gap <= SAME_RECORDING_SECONDS, F.lag("first").over(order)))
    same_length = named.join(lengths.where("first <> last"), ["title", "artist", "duration"]).select(
        F.col("song_id").alias("a"), F.col("first").alias("b"))
    links = near.where("near is not null").select(F.col("first").alias("a"), F.col("near").alias("b")).union(same_length)
    found = connected_components(links).withColumnRenamed("node", "song_id")
    records = songs.groupBy("song_id").agg(F.count_distinct("file_name").alias("records"))
    masters = cut_lineage(records.join(found, "song_id", "left").withColumn("master_song_id", F.coalesce("component", "song_id")))
    sizes = masters.groupBy("master_song_id").agg(F.count("*").alias("song_ids"), F.sum("records").alias("records"))
    return masters.drop("records").join(sizes, "master_song_id").select("song_id", "master_song_id", "song_ids", "records")


SONG_MASTER_CATALOGUE_SQL = """
WITH RECURSIVE r AS (
  SELECT song_id, file_name, duration, lower(trim(regexp_replace(title, ' +', ' ', 'g'))) AS t,
         lower(trim(regexp_replace(artist_name, ' +', ' ', 'g'))) AS a FROM song_catalog),
pairs AS (
  SELECT DISTINCT x.song_id AS a, y.song_id AS b FROM r x JOIN r y
    ON x.t = y.t AND x.a = y.a AND round(abs(x.duration - y.duration), 5) <= 2),
reach AS (SELECT DISTINCT song_id AS a, song_id AS b FROM r UNION SELECT reach.a, pairs.b FROM reach JOIN pairs ON reach.b = pairs.a),
masters AS (SELECT a AS song_id, min(b) AS master_song_id, count(*) AS song_ids FROM reach GROUP BY a),
n AS (SELECT song_id, count(DISTINCT file_name) AS n FROM r GROUP BY song_id)
SELECT masters.song_id, master_song_id, song_ids, records FROM masters
JOIN (SELECT master_song_id, CAST(sum(n) AS BIGINT) AS records FROM masters JOIN n USING (song_id) GROUP BY 1) USING (master_song_id)
"""


def songs_heard_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every song, the ten others heard in the most sessions with it.

    Songs are numbered in the order of their names. Each song is sent with the
    lists of songs of its sessions to one task, which counts and ranks them, so
    that no pair is shuffled. Sessions with many songs are cut into parts, and only
    two parts meet in one task.
    """
    plays = m.read_log(spark, data_dir).where((F.col("page") == m.PLAY_PAGE) & F.col("artist").isNotNull() & F.col("song").isNotNull())
    heard = plays.select("sessionId", "artist", "song").distinct()
    songs = key_sequence(heard.select("artist", "song").distinct(), ["artist", "song"], key="id")
    numbered = heard.join(songs, ["artist", "song"]).select("sessionId", F.col("id").cast("int").alias("x"))
    parts = numbered.groupBy("sessionId").agg(F.ceil(F.count("*") / SONGS_IN_A_PART).cast("int").alias("parts"), F.count("*").alias("n"))
    dealt = cut_lineage(numbered.join(parts, "sessionId").withColumn("part", F.pmod(F.xxhash64("x"), "parts").cast("int")))
    lists = dealt.groupBy("sessionId", "parts", "part").agg(F.collect_list("x").alias("others"))
    met = dealt.select("sessionId", F.col("part").alias("i"), "x").join(
        lists.select("sessionId", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("i"), "others"), ["sessionId", "i"])
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (dealt.agg(F.sum("n")).first()[0] or 0) // PAIRS_IN_A_TASK)
    pairs = met.select("x", "others").repartition(tasks, "x").select("x", F.explode("others").alias("y")).where("x <> y")
    ranked = pairs.groupBy("x", "y").agg(F.count("*").alias("sessions")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("x").orderBy(F.desc("sessions"), "y"))).where(F.col("rank") <= SUGGESTIONS)
    totals = dealt.groupBy("x").agg(F.count("*").alias("song_sessions"))
    others = songs.select(F.col("id").alias("y"), F.col("artist").alias("other_artist"), F.col("song").alias("other_song"))
    return ranked.join(totals, "x").join(songs.withColumnRenamed("id", "x"), "x").join(others, "y").select(
        "artist", "song", "rank", "other_artist", "other_song", "sessions", "song_sessions")


SONGS_HEARD_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT sessionId, artist, song FROM play_log WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
p AS (
  SELECT x.artist, x.song, y.artist AS other_artist, y.song AS other_song, count(*) AS sessions
  FROM h x JOIN h y ON x.sessionId = y.sessionId AND (x.artist <> y.artist OR x.song <> y.song) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY artist, song ORDER BY sessions DESC, other_artist, other_song) AS rank FROM p)
SELECT r.artist, r.song, CAST(rank AS INTEGER) AS rank, other_artist, other_song, sessions, song_sessions
FROM r JOIN (SELECT artist, song, count(*) AS song_sessions FROM h GROUP BY ALL) n ON r.artist = n.artist AND r.song = n.song
WHERE rank <= 10
"""


def song_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each song is left before its end, and how many seconds of it are really heard.

    A play with a length and a next play in its session can be judged. It is
    skipped if the next play starts more than a second before it would end.
    """
    use_utc(spark)
    plays = m.unique_lines(m.read_log(spark, data_dir).where(F.col("page") == m.PLAY_PAGE))
    order = Window.partitionBy("sessionId").orderBy("ts", "itemInSession", "file_name", "line_no")
    until_next = (F.lead("ts").over(order) - F.col("ts")) / 1000
    timed = plays.select("artist", "song", "length", until_next.alias("gap"))
    judged = F.col("length").isNotNull() & F.col("gap").isNotNull()
    early = judged & (F.col("gap") < F.col("length") - SKIP_SECONDS)
    counted = timed.groupBy("artist", "song").agg(
        F.count("*").alias("plays"), F.count_if(judged).alias("judged"), F.count_if(early).alias("skipped"),
        F.coalesce(F.sum(F.when(judged, F.least("gap", "length"))), F.lit(0.0)).alias("heard_seconds"))
    return counted.select("artist", "song", "plays", "judged", "skipped",
                          F.try_divide("skipped", "judged").alias("skip_share"), "heard_seconds")


SONG_SKIPS_SQL = """
WITH p AS (SELECT DISTINCT ON (file_name, line_no) * FROM play_log WHERE page = 'NextSong'),
t AS (
  SELECT artist, song, length,
         (lead(ts) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession, file_name, line_no) - ts) / 1000.0 AS gap FROM p)
SELECT artist, song, count(*) AS plays, count(*) FILTER (WHERE length + gap IS NOT NULL) AS judged,
       count(*) FILTER (WHERE gap < length - 1) AS skipped,
       count(*) FILTER (WHERE gap < length - 1) / nullif(count(*) FILTER (WHERE length + gap IS NOT NULL), 0) AS skip_share,
       coalesce(sum(least(gap, length)) FILTER (WHERE length + gap IS NOT NULL), 0) AS heard_seconds
FROM t GROUP BY artist, song
"""


# A title of n characters takes at most n/9 edits to a text of which they are a tenth. Cut into one piece more than
# that, it has a piece that no edit touches. ``{n}`` stands for the length.
_PIECES = "cast({n} div 9 + 1 as int)"
_PIECE_LENGTH = "cast({n} div ({n} div 9 + 1) as int)"


def unmatched_play_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue song meant by each unmatched (artist, song), if one is spelled nearly alike.

    The artist must be the same but for case and spaces. The titles may differ
    by edits of a tenth of the longer one's characters. Fewest edits win, then
    the smallest song id. Titles are compared only where they share a piece that
    the edits cannot all have touched, at about the same place; no match is lost.
    """
    missed = cut_lineage(unmatched_plays(spark, data_dir).select(
        "artist", "song", "plays", _plain("artist").alias("band"), _plain("song").alias("heard")))
    titles = m.read_catalog(spark, data_dir).groupBy(_plain("artist_name").alias("band"), _plain("title").alias("title")).agg(
        F.min("song_id").alias("song_id"))
    size = {"n": "length(title)"}
    pieces = titles.withColumn("size", F.expr(_PIECE_LENGTH.format(**size))).withColumn(
        "i", F.explode(F.expr(f"sequence(0, {_PIECES.format(**size)} - 1)"))).selectExpr(
        "band", "title", "song_id", "i * size + 1 as place", "substring(title, i * size + 1, size) as piece")
    # Titles within reach of a text of m characters have 9m/10 to 10m/9 of them.
    sizes = f"array_distinct(transform(sequence((9 * length(heard) + 9) div 10, 10 * length(heard) div 9), n -> {_PIECE_LENGTH.format(n='n')}))"
    probes = missed.select("band", "heard").distinct().withColumn("size", F.explode(F.expr(sizes))).withColumn(
        "at", F.explode(F.expr("sequence(1, length(heard) - size + 1)"))).selectExpr(
        "band", "heard", "at", "substring(heard, at, size) as piece")
    edits = F.expr("levenshtein(heard, title, cast(greatest(length(heard), length(title)) div 10 as int))")
    best = (probes.join(pieces, ["band", "piece"]).where("abs(at - place) <= length(title) div 9")
            .withColumn("edits", edits).where("edits >= 0")
            .groupBy("band", "heard").agg(F.min(F.struct("edits", "song_id")).alias("best")))
    return missed.join(best, ["band", "heard"], "left").select("artist", "song", "plays", "best.song_id", "best.edits")
