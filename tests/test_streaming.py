"""Streaming ingest: results do not depend on batch boundaries, restarts or files delivered twice."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from starloom.operators.merge import merge_insert_ignore
from starloom.plans.music import loads as ld
from starloom.plans.music import model as m
from starloom.streaming import log_stream as ls
from tests.conftest import assert_same_rows, rows_of_spark, sf_dir


def _land(spark, log, landing, days):
    for d in days:
        log.where(F.col("file_name").contains(d)).coalesce(1).write.mode("overwrite").json(f"{landing}/{d}")


def test_restart_and_duplicate_delivery_give_one_batch_result(spark, tmp_path):
    path = sf_dir("sf0.001")
    log = m.read_log(spark, path)
    catalog = m.read_catalog(spark, path)
    days = sorted(r[0] for r in log.select(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1))
                  .distinct().collect())
    landing, store, cp = str(tmp_path / "landing"), str(tmp_path / "store"), str(tmp_path / "cp")
    half = len(days) // 2
    _land(spark, log, landing, days[:half])
    ls.ingest_songplays(spark, landing, catalog, store, cp, max_files_per_trigger=3)
    ls.ingest_hourly_plays(spark, landing, store, cp + "-hourly", max_files_per_trigger=3)
    emitted = ls.current_hourly_plays(spark, store).agg(F.max("window_start")).first()[0]
    seen = log.where(F.col("file_name").rlike("|".join(days[:half]))).agg(F.max("ts")).first()[0]
    # Before the log ends, only hours whose end lies four days behind the latest event are final.
    assert emitted is not None and emitted.timestamp() * 1000 + 3_600_000 <= seen - 4 * 86_400_000
    for name in ("songplay", "user", "hourly"):
        ls.compact(spark, store, name)
    _land(spark, log, landing, days[half:])
    # A second delivery of an early day's file, arriving after the rest.
    shutil.copytree(f"{landing}/{days[1]}", f"{landing}/again-{days[1]}")
    ls.close_hourly_stream(spark, landing)
    ls.ingest_songplays(spark, landing, catalog, store, cp, max_files_per_trigger=2)
    ls.ingest_hourly_plays(spark, landing, store, cp + "-hourly", max_files_per_trigger=2)
    ls.compact(spark, store, "user")

    plays = m.unique_lines(m.plays(log))
    want_fact = merge_insert_ignore(None, ld.hashed_rows(plays, catalog), ["songplay_id"], ld.hash_key_order())
    assert_same_rows(rows_of_spark(ls.current_songplays(spark, store)),
                     rows_of_spark(want_fact.select(*ld.HASHED_COLUMNS)))

    want_users = m.user_dimension_from_plays(plays)
    assert_same_rows(rows_of_spark(ls.current_users(spark, store)), rows_of_spark(want_users))

    hours = plays.groupBy(F.date_trunc("hour", F.timestamp_millis("ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners"))
    assert_same_rows(rows_of_spark(ls.current_hourly_plays(spark, store)), rows_of_spark(hours))


def test_batches_do_not_pass_the_catalogue_through_the_driver(spark, tmp_path, monkeypatch):
    path, merge, plans = sf_dir("sf0.001"), ls._merge_songplays, []

    def noted(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return merge(rows)

    monkeypatch.setattr(ls, "_merge_songplays", noted)
    _land(spark, m.read_log(spark, path), str(tmp_path / "landing"), ["2018-11-05"])
    ls.ingest_songplays(spark, str(tmp_path / "landing"), m.read_catalog(spark, path), str(tmp_path / "store"), str(tmp_path / "cp"))
    assert plans and not any("Broadcast" in p for p in plans)


def test_hourly_state_holds_one_row_for_each_hour_and_user(spark, tmp_path):
    landing, store, cp = (str(tmp_path / x) for x in ("landing", "store", "cp"))
    # Made-up log: two users play 30 songs each within an hour, and both deliveries of the file hold all lines.
    lines = spark.range(60).select(F.lit("made-up.json").alias("file_name"), F.col("id").alias("line_no"), F.lit(m.PLAY_PAGE).alias("page"),
                                   (F.lit(1541030400000) + F.col("id") * 1000).alias("ts"), (F.col("id") % 2).cast("string").alias("userId"))
    for delivery in ("a", "b"):
        lines.coalesce(1).write.json(f"{landing}/{delivery}")
    ls.ingest_hourly_plays(spark, landing, store, cp, max_files_per_trigger=1)
    assert spark.read.format("statestore").load(cp).count() == 2
    ls.close_hourly_stream(spark, landing)
    ls.ingest_hourly_plays(spark, landing, store, cp)
    assert [(r.plays, r.listeners) for r in ls.current_hourly_plays(spark, store).collect()] == [(60, 2)]
