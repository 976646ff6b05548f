"""Column functions and generic operators on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.text import address_field, place_label_city, place_label_state, play_key_hash, try_int
from starloom.functions.time import calendar_parts, day_offset_to_date, epoch_ms_to_second, weekday_number
from starloom.operators.cleaning import impute_mean, keep_first_per_key
from starloom.operators.geo import haversine_km, nearest_place
from starloom.operators.keys import key_sequence
from starloom.operators.merge import merge_insert_ignore, merge_last_write_wins, merge_update_columns
from starloom.operators.quality import check_duplicates, check_nulls, enforce, profile_nulls
from starloom.plans.music import model as m


def test_epoch_and_weekdays(spark):
    df = spark.createDataFrame([(1541289600796,)], "ts long")
    row = df.select(epoch_ms_to_second("ts").alias("t")).select(
        "t", weekday_number("t", "monday").alias("mon"), weekday_number("t", "sunday").alias("sun")).first()
    assert row.t == dt.datetime(2018, 11, 4, 0, 0, 0)
    assert (row.mon, row.sun) == (6, 0)


def test_iso_week_at_year_end(spark):
    parts = calendar_parts(F.lit(dt.date(2018, 12, 31)), with_hour=False)
    row = spark.range(1).select(parts["week"].alias("w"), parts["year"].alias("y")).first()
    assert (row.w, row.y) == (1, 2018)


def test_day_numbers(spark):
    df = spark.createDataFrame([(20545.0,), (0.0,), (None,), (float("nan"),), (1e12,), (-0.5,)], "d double")
    got = [r[0] for r in df.select(day_offset_to_date("d", zero_as_null=True)).collect()]
    assert got == [dt.date(2016, 4, 1), None, None, None, None, dt.date(1959, 12, 31)]


def test_text_to_int(spark):
    df = spark.createDataFrame([("",), ("11.0",), ("-2.7",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(try_int("s")).collect()] == [None, 11, -2, None, None]


def test_place_labels(spark):
    df = spark.createDataFrame([("ELM, ZZ #X",), ("ELM ZZ",), ("ELM, PIER, ZZ",), ("QUELVOS, AZ      ",)], "l string")
    got = [(r[0], r[1]) for r in df.select(place_label_city("l"), place_label_state("l")).collect()]
    assert got == [("elm", "ZZ"), ("elm zz", "Nil"), ("elm", "PIER"), ("quelvos", "AZ")]


def test_address_field(spark):
    # Made-up address dictionaries written as text, as a geocoder would return them.
    rows = [("{'city': 'Alder-Vale', 'state': 'X'}",), ("{'town': 'x'}",), (None,),
            ("{'city': \"O'Brien\", 'county': 'Y'}",), ("not a dict",)]
    df = spark.createDataFrame(rows, "g string")
    got = [r[0] for r in df.select(address_field("g")).collect()]
    assert got == ["alder-vale", "Nil", "Nil", "o'brien", "Nil"]
    strict = [r[0] for r in df.select(address_field("g", strict=True)).collect()]
    assert strict == ["Nil", "Nil", "Nil", "Nil", "Nil"]


def test_play_key_hash(spark):
    df = spark.createDataFrame([(7, dt.datetime(2018, 11, 4)), (None, dt.datetime(2018, 11, 4))], "s long, t timestamp")
    got = [r[0] for r in df.select(play_key_hash("s", "t")).collect()]
    assert got == ["93256ceca7165604d798212fa0d846eb", None]


def test_three_merge_rules(spark):
    rows = spark.createDataFrame([(1, "Ann", "free", 1), (1, "Anne", "paid", 2)],
                                 "id int, name string, level string, o int")
    ignore = merge_insert_ignore(None, rows, ["id"], ["o"]).select("name", "level").first()
    update = merge_update_columns(None, rows, ["id"], ["level"], ["o"]).select("name", "level").first()
    last = merge_last_write_wins(None, rows, ["id"], ["o"]).select("name", "level").first()
    assert tuple(ignore) == ("Ann", "free")
    assert tuple(update) == ("Ann", "paid")
    assert tuple(last) == ("Anne", "paid")


def test_update_takes_null_from_last_row(spark):
    rows = spark.createDataFrame([(1, "x", 1), (1, None, 2)], "id int, loc string, o int")
    assert merge_update_columns(None, rows, ["id"], ["loc"], ["o"]).first().loc is None


def _dict_model(target, batch, rule):
    table = {k: dict(v) for k, v in target.items()}
    for key, name, level, _ in sorted(batch, key=lambda r: r[3]):
        if key not in table:
            table[key] = {"name": name, "level": level}
        elif rule == "update":
            table[key]["level"] = level
        elif rule == "last":
            table[key] = {"name": name, "level": level}
    return table


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.sampled_from(["a", "b", None]),
                          st.sampled_from(["free", "paid", None])), min_size=1, max_size=12),
       st.sampled_from(["ignore", "update", "last"]))
def test_merges_equal_row_by_row_model(spark, rows, rule):
    batch = [(k, n, lv, i) for i, (k, n, lv) in enumerate(rows)]
    half = len(batch) // 2
    first, second = batch[:half], batch[half:]

    def df(rs):
        return spark.createDataFrame(rs, "id int, name string, level string, o int")

    fn = {"ignore": lambda t, b: merge_insert_ignore(t, b, ["id"], ["o"]),
          "update": lambda t, b: merge_update_columns(t, b, ["id"], ["level"], ["o"]),
          "last": lambda t, b: merge_last_write_wins(t, b, ["id"], ["o"])}[rule]
    target = fn(None, df(first)).select("id", "name", "level", "o") if first else None
    merged = fn(target, df(second)).select("id", "name", "level")
    got = {r.id: {"name": r.name, "level": r.level} for r in merged.collect()}
    want = _dict_model(_dict_model({}, first, rule), second, rule)
    assert got == want
    again = fn(merged.withColumn("o", F.lit(-1)), df(second)).select("id", "name", "level")
    if rule != "ignore":
        assert {r.id: {"name": r.name, "level": r.level} for r in again.collect()} == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=0, max_size=60), st.integers(1, 5), st.integers(0, 10))
def test_key_sequence_dense_in_order(spark, hot, parts, start):
    rows = [(h, i) for i, h in enumerate(hot)]
    df = spark.createDataFrame(rows, "h int, i int")
    out = key_sequence(df, [F.col("h"), F.col("i")], key="k", start=start, partitions=parts).collect()
    ordered = sorted(out, key=lambda r: (r.h, r.i))
    assert [r.k for r in ordered] == list(range(start, start + len(rows)))


def test_impute_mean_over_complete_rows(spark):
    df = spark.createDataFrame([(2, 1), (3, 1), (100, None), (None, 1)], "a int, b int")
    filled = impute_mean(df, ["a"]).orderBy(F.col("b").asc_nulls_last(), "a").collect()
    assert sorted(r.a for r in filled) == [2, 2, 3, 100]


def test_duplicates_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "k int")
    assert [tuple(r) for r in check_duplicates(df, "k").collect()] == [(1, 2)]
    assert check_nulls(df, "k").count() == 2


def test_profile_nulls_counts_nan(spark):
    df = spark.createDataFrame([(float("nan"), None), (1.0, "x"), (None, "")], "d double, s string")
    got = {r.column_name: r.missing for r in profile_nulls(df).collect()}
    assert got == {"d": 2, "s": 1}


def test_enforce_names_failed_checks(spark):
    report = spark.createDataFrame([("fact", "not_empty", 1, False), ("state", "null_key", 0, True)],
                                   "table_name string, check_name string, failures long, passed boolean")
    with pytest.raises(RuntimeError, match="fact.not_empty"):
        enforce(report)


def test_song_matching_rules(spark):
    plays = spark.createDataFrame([("t", "a", 200.4, "u", "s1")], "song string, artist string, length double, "
                                                                   "userId string, file_name string")
    catalog = spark.createDataFrame(
        [("t", "a", 200.1, "S1", "A1"), ("t", "a", 200.5, "S2", "A1")],
        "title string, artist_name string, duration double, song_id string, artist_id string")
    assert m.matched_plays(plays, catalog).count() == 2
    assert m.matched_plays(plays, catalog, with_duration=True).count() == 0
    rounded = m.plays_left_rounded(plays, catalog).collect()
    assert [r.song_id for r in rounded] == ["S1"]
    first = keep_first_per_key(catalog, ["title", "artist_name"], ["song_id"]).collect()
    assert [r.song_id for r in first] == ["S1"]


def _brute_nearest(points, places, max_km):
    out = {}
    for pid, lat, lon in points:
        best = None
        for qid, qlat, qlon in places:
            p1, p2 = math.radians(lat), math.radians(qlat)
            a = (math.sin((p2 - p1) / 2) ** 2
                 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(qlon - lon) / 2) ** 2)
            d = 2 * 6371.0 * math.asin(math.sqrt(a))
            if d <= max_km and (best is None or (d, qid) < (best[1], best[0])):
                best = (qid, d)
        out[pid] = best[0] if best else None
    return out


@pytest.mark.parametrize("levels", [1, 3])
@pytest.mark.parametrize("max_km", [5.0, 50.0, 400.0])
def test_nearest_place_equals_brute_force(spark, max_km, levels):
    rng = random.Random(int(max_km))
    places = [(i, rng.uniform(-89.9, 89.9), rng.uniform(-180, 180)) for i in range(300)]
    # Points near the antimeridian and the poles, plus random ones.
    places += [(1000, 10.0, 179.99), (1001, 89.95, 0.0), (1002, -89.95, 90.0)]
    points = [(i, rng.uniform(-89.9, 89.9), rng.uniform(-180, 180)) for i in range(200)]
    points += [(500, 10.0, -179.99), (501, 89.95, 170.0), (502, -89.97, -90.0), (503, 0.0, 0.0)]
    pts = spark.createDataFrame(points, "id long, lat double, lon double")
    pls = spark.createDataFrame(places, "pid long, plat double, plon double")
    got = {r.id: r.pid for r in nearest_place(pts, "id", "lat", "lon", pls, "pid", "plat", "plon", [], max_km,
                                                   levels=levels)
           .select("id", "pid").collect()}
    assert got == _brute_nearest(points, places, max_km)


def test_haversine_quarter_circle(spark):
    d = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(90.0))).first()[0]
    assert abs(d - math.pi * 6371.0 / 2) < 1e-6
