"""Streaming ingest of play-log files: songplay fact, users and hourly play counts.

Each job reads new files from a landing folder with a fixed schema, keeps its
progress in a checkpoint folder, and runs until the files present are done
(``availableNow``). Every micro-batch writes its partial result under a folder
named by the batch id, so a replayed batch overwrites itself instead of adding
rows. The current tables are keyed merges of all partials; the merge rules are
order-free (min or max by a total order), so results do not depend on batch
boundaries, restarts, late files or files delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.music import model as m
from starloom.plans.music.loads import HASHED_COLUMNS, hash_key_order, hashed_rows
from starloom.session import use_utc
from starloom.sources.sinks import read_if_there

LOG_SCHEMA = m.LOG_SCHEMA
LATENESS = "4 days"


def read_log_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New JSON-lines log files below ``landing`` as a stream, with the fixed log schema."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(landing)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------- songplay fact and users

def ingest_songplays(spark: SparkSession, landing: str, catalog: DataFrame, store: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process the log files present: each batch's best row per hashed key and per-user partials.

    Both keep one row a key, so lines delivered twice need not be dropped before.
    Every batch meets the catalogue in a sort-merge join: a broadcast would
    pass it through the driver each time.
    """
    use_utc(spark)
    songs = catalog.hint("merge")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        plays = m.plays(batch)
        _merge_songplays(hashed_rows(plays, songs)).write.mode("overwrite").parquet(f"{store}/songplay_batches/batch_id={batch_id}")
        ev = F.struct(*[F.col(c) for c in m.EVENT_ORDER])
        users = plays.groupBy(F.col("userId").alias("user_id")).agg(
            F.min_by(F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                              "gender"), ev).alias("_n"), F.min(ev).alias("_first"),
            F.max_by("level", ev).alias("level"), F.max(ev).alias("_last"))
        users.write.mode("overwrite").parquet(f"{store}/user_batches/batch_id={batch_id}")

    _run(read_log_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(merge_batch), checkpoint)


def _live_rows(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Rows of the latest snapshot of ``name`` plus every batch written after it.

    Batches live in ``<name>_batches/batch_id=N``; a compaction writes
    ``<name>_snapshots/upto=N`` holding the merged rows of batches up to N.
    Because every merge here is order-free and idempotent, merging a
    snapshot with newer batches gives the same rows as merging all batches.
    """
    batches = spark.read.parquet(f"{store}/{name}_batches")
    snapshots_path = f"{store}/{name}_snapshots"
    snapshots = read_if_there(spark, snapshots_path)
    if snapshots is None:
        return batches.drop("batch_id")
    upto = snapshots.agg(F.max("upto")).first()[0]
    latest = snapshots.where(F.col("upto") == upto).drop("upto")
    newer = batches.where(F.col("batch_id") > upto).drop("batch_id")
    return latest.unionByName(newer)


def _merge_songplays(rows: DataFrame) -> DataFrame:
    order = F.struct(*hash_key_order())
    return rows.groupBy("songplay_id").agg(F.min_by(F.struct(*rows.columns), order).alias("r")).select("r.*")


def _merge_users(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.min_by("_n", "_first").alias("_n"), F.min("_first").alias("_first"),
                                       F.max_by("level", "_last").alias("level"), F.max("_last").alias("_last"))


def compact(spark: SparkSession, store: str, name: str) -> None:
    """Fold the batches of ``name`` ('songplay', 'user' or 'hourly') into a new snapshot.

    Later reads start from the snapshot and merge only newer batches, so
    their cost follows the data since the last compaction, not all history.
    """
    merge = {"songplay": _merge_songplays, "user": _merge_users, "hourly": _merge_hourly}[name]
    upto = spark.read.parquet(f"{store}/{name}_batches").agg(F.max("batch_id")).first()[0]
    merge(_live_rows(spark, store, name)).write.mode("overwrite").parquet(f"{store}/{name}_snapshots/upto={upto}")


def current_songplays(spark: SparkSession, store: str) -> DataFrame:
    """The songplay fact: per hashed key, the winning row over every batch so far."""
    return _merge_songplays(_live_rows(spark, store, "songplay")).select(*HASHED_COLUMNS)


def current_users(spark: SparkSession, store: str) -> DataFrame:
    """Users: names from the earliest play and level from the latest, over every batch so far."""
    return _merge_users(_live_rows(spark, store, "user")).select("user_id", "_n.first_name", "_n.last_name",
                                                                 "_n.gender", "level")


# ---------------------------------------------------------------- hourly plays

# A log row that only moves event time past every real play: it closes all open hours.
END_OF_STREAM_PAGE = "EndOfStream"
END_OF_STREAM_TS = 253402300799000  # 9999-12-31 23:59:59 UTC in epoch milliseconds
END_OF_STREAM_FOLDER = "end-of-stream"


class StreamClosed(Exception):
    """Files were offered to a stream whose last hours have been emitted."""


def ingest_hourly_plays(spark: SparkSession, landing: str, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Count plays per (hour of event time, user) as files arrive, emitting each hour once it is final.

    The watermark trails the latest event time by four days. The checkpointed
    state holds, for each hour and user, the set of lines (file, line) with a
    play, so a line delivered again counts once. When the watermark passes the
    hour's end, the sizes of its sets are emitted (append mode), once. No row up
    to four days late is lost. After ``close_hourly_stream``, the next run
    emits every hour still open. That run is the last one: a later one would drop
    its plays as too late, so it raises an error instead.
    """
    use_utc(spark)
    if read_if_there(spark, f"{store}/closed") is not None:
        raise StreamClosed(f"the hourly plays in {store} are closed; take a new store and checkpoint for further files")
    events = read_log_stream(spark, landing, max_files_per_trigger).withColumn("event_time", F.timestamp_millis("ts"))
    # The condition names event_time so that it stays behind the watermark, which every row moves on.
    plays = events.withWatermark("event_time", LATENESS).where(F.when(F.col("page") == m.PLAY_PAGE, F.col("event_time")).isNotNull())
    per_user = plays.groupBy(F.window("event_time", "1 hour").alias("w"), "userId").agg(
        F.size(F.collect_set(F.struct(*m.LINE_KEY))).cast("long").alias("plays"))

    def append_final(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").alias("window_start"), "userId", "plays", F.lit(batch_id).alias("_seq")) \
            .write.mode("overwrite").parquet(f"{store}/hourly_batches/batch_id={batch_id}")

    _run(per_user.writeStream.outputMode("append").foreachBatch(append_final), checkpoint)
    end = read_if_there(spark, f"{landing}/{END_OF_STREAM_FOLDER}", "json")
    if end is not None:
        end.write.mode("overwrite").parquet(f"{store}/closed")


def close_hourly_stream(spark: SparkSession, landing: str) -> None:
    """Mark the end of the log in ``landing`` so the next run closes and emits every open hour.

    Writes one non-play row whose event time lies past every real play. Rows
    arriving after it would be too late, so call it only when the log ends.
    """
    marker = spark.createDataFrame([(END_OF_STREAM_FOLDER, 0, END_OF_STREAM_PAGE, END_OF_STREAM_TS)],
                                   "file_name string, line_no long, page string, ts long")
    marker.write.mode("append").json(f"{landing}/{END_OF_STREAM_FOLDER}")


def _merge_hourly(rows: DataFrame) -> DataFrame:
    # Append mode emits each (hour, user) once; a replayed batch rewrites its own folder.
    return rows.groupBy("window_start", "userId").agg(F.max_by("plays", "_seq").alias("plays"),
                                                      F.max("_seq").alias("_seq"))


def current_hourly_plays(spark: SparkSession, store: str) -> DataFrame:
    """Plays and distinct listeners per hour window, from the latest count of each (hour, user)."""
    latest = _merge_hourly(_live_rows(spark, store, "hourly"))
    return latest.groupBy("window_start").agg(F.sum("plays").cast("long").alias("plays"),
                                              F.count(F.lit(1)).alias("listeners"))
