"""Music dimensions, activity reports, query tables and log housekeeping against SQL statements."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from starloom.plans.music import activity as a
from starloom.plans.music import dimensions as d
from starloom.plans.music import logs as lg
from starloom.plans.music import loads, reports
from starloom.plans.music import model as m
from starloom.plans.music import query_tables as qt
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir

CASES = [
    ("song_dimension", d.song_dimension, d.SONG_DIMENSION_SQL, False),
    ("artist_dimension", d.artist_dimension, d.ARTIST_DIMENSION_SQL, False),
    ("user_dimension", d.user_dimension, d.USER_DIMENSION_SQL, False),
    ("time_dimension", d.time_dimension, d.TIME_DIMENSION_SQL, False),
    ("latest_start_times", d.latest_start_times, d.LATEST_START_TIMES_SQL, True),
    ("star_row_counts", d.star_row_counts, d.STAR_ROW_COUNTS_SQL, False),
    ("artist_location_conflicts", d.artist_location_conflicts, d.ARTIST_LOCATION_CONFLICTS_SQL, False),
    ("session_summary", a.session_summary, a.SESSION_SUMMARY_SQL, False),
    ("daily_active_users", a.daily_active_users, a.DAILY_ACTIVE_USERS_SQL, False),
    ("plan_upgrades", a.plan_upgrades, a.PLAN_UPGRADES_SQL, False),
    ("session_gaps", a.session_gaps, a.SESSION_GAPS_SQL, False),
    ("plays_by_session_item", qt.plays_by_session_item, qt.PLAYS_BY_SESSION_ITEM_SQL, False),
    ("plays_by_user_session", qt.plays_by_user_session, qt.PLAYS_BY_USER_SESSION_SQL, False),
    ("listeners_by_song", qt.listeners_by_song, qt.LISTENERS_BY_SONG_SQL, False),
    ("song_at_position", qt.song_at_position, qt.SONG_AT_POSITION_SQL, False),
    ("session_playlist", qt.session_playlist, qt.SESSION_PLAYLIST_SQL, True),
    ("song_listeners", qt.song_listeners, qt.SONG_LISTENERS_SQL, False),
    ("music_query_tables_load", qt.music_query_tables_load, qt.MUSIC_QUERY_TABLES_LOAD_SQL, False),
    ("log_file_manifest", lg.log_file_manifest, lg.LOG_FILE_MANIFEST_SQL, False),
    ("log_period_stage", lg.log_period_stage, lg.LOG_PERIOD_STAGE_SQL, False),
    ("log_dedup_by_day", lg.log_dedup_by_day, lg.LOG_DEDUP_BY_DAY_SQL, False),
    ("log_width_check", lg.log_width_check, lg.LOG_WIDTH_CHECK_SQL, False),
    ("late_rows_by_delivery", lg.late_rows_by_delivery, lg.LATE_ROWS_BY_DELIVERY_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, fn, sql, ordered):
    path = sf_dir(folder)
    got = rows_of_spark(fn(spark, path))
    want = rows_of_duck(duck_for(path), sql)
    assert_same_rows(got, want, ordered=ordered)


def test_approx_listeners_within_error(spark):
    path = sf_dir("sf0.01")
    got = {(r[0], r[1]): r[2] for r in a.approx_song_listeners(spark, path).collect()}
    exact = dict(((r[0], r[1]), r[2]) for r in duck_for(path).execute(
        "SELECT artist, song, count(DISTINCT userId) FROM play_log WHERE page = 'NextSong' GROUP BY 1, 2").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_upgrades_split_over_many_chunks_match_one_chunk(spark):
    from pyspark.sql import functions as F

    from starloom.plans.music import model as m

    log = m.read_log(spark, sf_dir("sf0.01"))
    rows = m.unique_lines(log.where((F.col("userId") != "") & F.col("level").isNotNull())) \
        .select("userId", "level", *m.EVENT_ORDER)
    many = rows_of_spark(a.level_upgrades(rows, partitions=64))
    one = rows_of_spark(a.level_upgrades(rows, partitions=1))
    assert_same_rows(many, one)
    assert len(many) > 0


def test_rebuilt_sessions_do_not_depend_on_chunks(spark):
    from pyspark.sql import functions as F

    from starloom.plans.music import model as m

    log = m.read_log(spark, sf_dir("odd"))
    rows = m.unique_lines(log.where(F.col("userId") != "")).select("userId", *m.EVENT_ORDER)
    for gap in (60_000, 1_800_000):
        one = rows_of_spark(a.rebuilt_sessions(rows, gap, partitions=1))
        many = rows_of_spark(a.rebuilt_sessions(rows, gap, partitions=97))
        assert_same_rows(one, many)


def test_later_log_files_keep_the_lines_of_a_day(spark, tmp_path):
    log, out = spark.read.parquet(f"{sf_dir('sf0.001')}/play_log.parquet"), str(tmp_path / "days")
    early = F.col("file_name") < "log_data/2018/11/20"
    log.where(early).write.parquet(str(tmp_path / "a" / "play_log.parquet"))
    log.where(~early).write.parquet(str(tmp_path / "b" / "play_log.parquet"))
    lg.log_dedup_by_day(spark, str(tmp_path / "a"), out)
    both = lg.log_dedup_by_day(spark, str(tmp_path / "b"), out)
    assert both.count() == log.select("file_name", "line_no").distinct().count()


def _shared_names(spark, path):
    """Made-up plays and songs: one song id under two titles, a crowded title, and plays within one second."""
    songs = [(f"S{i}", "Hit", "Band", "A1", f"{i}") for i in range(150)] + [
        ("S0", "Hit (live)", "Band", "A1", "x"), ("T", "Other", "Band", "A1", "y"), ("T", "Other", "Band", "A2", "z")]
    spark.createDataFrame(songs, "song_id string, title string, artist_name string, artist_id string, file_name string") \
        .selectExpr("*", "1 AS num_songs", "0 AS year", "1.5D AS duration", "'' AS artist_location", "0D AS artist_latitude",
                    "0D AS artist_longitude").write.parquet(f"{path}/song_catalog.parquet")
    plays = [(f"f{i % 2}", i, song, 1541030448000 + i % 3, "free" if i % 2 else "paid")
             for i, song in enumerate(["Hit", "Hit", "Hit (live)", "Hit (live)", "Other", "None", None])]
    spark.createDataFrame(plays + plays[:2], "file_name string, line_no long, song string, ts long, level string").selectExpr(
        "*", "'NextSong' AS page", "'Band' AS artist", "'7' AS userId", "3L AS sessionId", "'Here' AS location", "'x' AS userAgent",
        "'F' AS firstName", "'L' AS lastName", "'F' AS gender").write.parquet(f"{path}/play_log.parquet")


def test_fact_counts_equal_the_fact_where_songs_share_names(spark, tmp_path):

    _shared_names(spark, tmp_path)
    path = str(tmp_path)
    con = duckdb.connect()
    for t in ("play_log", "song_catalog"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet/*.parquet')")
    log, catalog = m.read_log(spark, path), m.read_catalog(spark, path)
    assert_same_rows(rows_of_spark(m.warehouse_fact(log, catalog)), rows_of_duck(con, loads.MUSIC_WAREHOUSE_LOAD_SQL))
    for fn, sql in ((reports.plays_by_level, reports.PLAYS_BY_LEVEL_SQL), (reports.traffic_by_hour, reports.TRAFFIC_BY_HOUR_SQL),
                    (reports.top_artists, reports.TOP_ARTISTS_SQL), (d.star_row_counts, d.STAR_ROW_COUNTS_SQL)):
        assert_same_rows(rows_of_spark(fn(spark, path)), rows_of_duck(con, sql))
    fact = loads.music_warehouse_load(spark, path, f"{path}/out")
    assert sorted(r.songplay_id for r in fact.collect()) == list(range(fact.count()))
    assert_same_rows(rows_of_spark(fact.drop("songplay_id")), rows_of_duck(con, loads.MUSIC_WAREHOUSE_LOAD_SQL))
