"""Erased listeners, compared facts and repaired titles, against SQL, plain versions and rows worked out by hand."""

from __future__ import annotations

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from starloom.plans.music import erasure
from starloom.plans.music import recordings as r
from starloom.plans.music.reports import unmatched_plays
from tests.conftest import assert_same_rows, rows_of_spark, sf_dir

LOG_COLUMNS = "file_name string, line_no long, page string, userId string, artist string, song string"


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_erasure_leaves_other_partitions_and_rows_without_a_user(spark, tmp_path):
    # made-up rows: day 1 has only the erased user, day 2 both and a row without a user, day 3 and the undated row only others
    rows = [("a", 1, "2018-11-01"), ("a", 2, "2018-11-02"), ("b", 3, "2018-11-02"), (None, 4, "2018-11-02"), ("b", 5, "2018-11-03"),
            ("A", 6, None)]
    path = f"{tmp_path}/log"
    spark.createDataFrame(rows, "userId string, n int, day string").withColumn("event_date", F.to_date("day")).drop("day").write.partitionBy(
        "event_date").parquet(path)
    table = erasure.StoredTable("log", path, "userId", F.coalesce(F.col("event_date").cast("string"), F.lit("undated")), ("event_date",))
    before = _files(path)
    got = sorted(tuple(x)[1:] for x in erasure.erase_users(spark, table, ["a", "nobody"]).collect())
    assert got == [("2018-11-01", 1, 1, 0), ("2018-11-02", 3, 1, 2), ("2018-11-03", 1, 0, 1), ("undated", 1, 0, 1)]
    after = _files(path)
    untouched = {f: t for f, t in before.items() if "2018-11-03" in f or "HIVE" in f}
    assert len(untouched) == 2 and untouched.items() <= after.items()
    assert sorted(x.n for x in spark.read.parquet(path).collect()) == [3, 4, 5, 6]
    again = erasure.erase_users(spark, table, ["a"]).collect()
    assert sum(x.rows_erased for x in again) == 0 and _files(path) == after


def test_erasure_fails_if_rows_stay(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/users"
    spark.createDataFrame([("a",), ("b",)], "user_id string").write.parquet(path)
    monkeypatch.setattr(erasure, "sink_parquet", lambda df, path: None)
    with pytest.raises(erasure.ErasureIncomplete):
        erasure.erase_users(spark, erasure.StoredTable("users", path, "user_id", F.lit("all")), ["a"])


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(text: str) -> str:
    return re.sub(" +", " ", text).strip(" ").lower()


def _repaired(pairs, songs):
    """Every pair against every song of its artist."""
    by_artist = {}
    for artist, title, song_id in songs:
        by_artist.setdefault(_plain(artist), set()).add((_plain(title), song_id))
    out = []
    for artist, song, plays in pairs:
        fits = []
        for title, song_id in by_artist.get(_plain(artist), ()) if artist is not None and song is not None else ():
            longer = max(len(title), len(_plain(song)))
            if 10 * abs(len(title) - len(_plain(song))) <= longer:
                n = _edits(_plain(song), title)
                if 10 * n <= longer:
                    fits.append((n, song_id))
        edits, song_id = min(fits, default=(None, None))
        out.append((artist, song, plays, song_id, edits))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repairs_match_a_comparison_of_all_titles(spark, folder):
    path = sf_dir(folder)
    pairs = [(x.artist, x.song, x.plays) for x in unmatched_plays(spark, path).collect()]
    songs = spark.read.parquet(f"{path}/song_catalog.parquet").select("artist_name", "title", "song_id").collect()
    assert_same_rows(rows_of_spark(r.unmatched_play_repair(spark, path)), _repaired(pairs, songs))


def test_repairs_of_misspelled_titles(spark, tmp_path):
    # made-up titles of many lengths, each heard with edits spread over it, up to and beyond what is allowed
    text = "the quick brown fox jumps over a lazy dog while sixty zippers were quickly picked from the woven jute bag"
    songs = [("Band", text[:n].strip(), f"S{n:03}") for n in (0, 1, 5, 8, 9, 10, 11, 18, 19, 20, 27, 30, 45, 60, 90, 100)] + [
        ("Band", "Élan vital", "S900"), ("Band", "elan vital", "S901"), ("Other", text[:30], "S000")]
    heard = {(None, "x"), ("Band", None), ("Nobody", "x"), (" BAND", "ÉLAN  vital")}
    for _, title, _ in songs:
        for edits in range(len(title) // 8 + 2):
            step = max(1, len(title) // (edits + 1))
            places = {(i + 1) * step - 1 for i in range(edits)}
            for change in ("#", "", None):
                heard.add(("band ", "".join((change if change is not None else "#" + c) if i in places else c for i, c in enumerate(title))))
    rows = [("f", i, "NextSong", "1", artist, song) for i, (artist, song) in enumerate(sorted(heard, key=str))]
    spark.createDataFrame(rows, LOG_COLUMNS).write.parquet(f"{tmp_path}/play_log.parquet")
    spark.createDataFrame(songs, "artist_name string, title string, song_id string").write.parquet(f"{tmp_path}/song_catalog.parquet")
    want = _repaired([(artist, song, 1) for artist, song in heard], songs)
    assert sum(x[3] is not None and x[4] > 3 for x in want) > 5
    assert_same_rows(rows_of_spark(r.unmatched_play_repair(spark, str(tmp_path))), want)
