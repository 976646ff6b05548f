"""Recordings, suggestions, skips, daily stays and the load's reconciliation, against SQL and rows worked out by hand."""

from __future__ import annotations

import pytest

from starloom.plans.arrivals import monitor as s
from starloom.plans.music import recordings as r
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir

CASES = [
    ("song_master_catalogue", r.song_master_catalogue, r.SONG_MASTER_CATALOGUE_SQL),
    ("songs_heard_together", r.songs_heard_together, r.SONGS_HEARD_TOGETHER_SQL),
    ("song_skips", r.song_skips, r.SONG_SKIPS_SQL),
    ("daily_stay_monitor", s.daily_stay_monitor, s.DAILY_STAY_MONITOR_SQL),
    ("arrivals_load_reconciliation", s.arrivals_load_reconciliation, s.ARRIVALS_LOAD_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, fn, sql):
    path = sf_dir(folder)
    assert_same_rows(rows_of_spark(fn(spark, path)), rows_of_duck(duck_for(path), sql))


def test_recordings_chain_over_durations_and_song_ids(spark, tmp_path):
    # made-up songs: A-B-C chain by two seconds each, D is too long, and the second record of D ties it to E
    rows = [("C", "My  Song", "Band", 14.0, "1"), ("B", "my song ", "band", 12.0, "2"), ("A", "My Song", "Band", 10.0, "3"),
            ("D", "My Song", "Band", 16.1, "4"), ("D", "Other", "Band", 50.0, "5"), ("E", "other", "BAND", 51.5, "6"),
            ("F", "My Söng", "Band", 10.0, "7")]
    spark.createDataFrame(rows, "song_id string, title string, artist_name string, duration double, file_name string").write.parquet(
        f"{tmp_path}/song_catalog.parquet")
    got = sorted(tuple(x) for x in r.song_master_catalogue(spark, str(tmp_path)).collect())
    assert got == [("A", "A", 3, 3), ("B", "A", 3, 3), ("C", "A", 3, 3), ("D", "D", 2, 3), ("E", "D", 2, 3), ("F", "F", 1, 1)]


def test_long_sessions_meet_in_parts(spark, monkeypatch):
    monkeypatch.setattr(r, "SONGS_IN_A_PART", 3)
    path = sf_dir("sf0.001")
    assert_same_rows(rows_of_spark(r.songs_heard_together(spark, path)), rows_of_duck(duck_for(path), r.SONGS_HEARD_TOGETHER_SQL))


def test_a_fact_with_a_missing_row_fails_after_the_report(spark, tmp_path):
    raw = spark.read.parquet(f"{sf_dir('sf0.001')}/arrival_records.parquet")
    with pytest.raises(s.IncompleteLoad):
        s.reconcile_arrivals(raw, raw.limit(3), f"{tmp_path}/report")
    assert spark.read.parquet(f"{tmp_path}/report").count() > 0
