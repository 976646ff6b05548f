"""More column functions and small sinks on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions.text import after_first, coordinate_text, normalize_text, split_token, try_long
from starloom.functions.time import date_key, to_event_time
from starloom.operators.keys import key_unique, next_key_start
from starloom.operators.relational import join_first_match, top_k, union_batches
from starloom.sources.sinks import align_to, reset_tables


def test_event_time_units(spark):
    df = spark.createDataFrame([(1541289600, 1541289600796, "2018-11-04T00:00:00", "nope")],
                               "s long, ms long, iso string, bad string")
    row = df.select(to_event_time("s", "s").alias("a"), to_event_time("ms", "ms").alias("b"),
                    to_event_time("ms", "ms_to_s").alias("c"), to_event_time("iso", "iso").alias("d"),
                    to_event_time("bad", "iso").alias("e")).first()
    assert row.a == row.c == row.d == dt.datetime(2018, 11, 4)
    assert row.b == dt.datetime(2018, 11, 4, 0, 0, 0, 796000)
    assert row.e is None


def test_text_helpers(spark):
    df = spark.createDataFrame([("  Mixed Case ", "US-CA", "a,b", "12.9")], "t string, r string, s string, n string")
    row = df.select(normalize_text("t", "lower").alias("lo"), normalize_text("t", "upper").alias("up"),
                    after_first("r", "-").alias("st"), after_first("s", "-").alias("none"),
                    split_token("s", ",", 1).alias("second"), split_token("s", ",", 5).alias("missing"),
                    coordinate_text(F.lit("1.5"), F.lit("-2")).alias("coord"), try_long("n").alias("n"),
                    date_key(F.lit(dt.date(2016, 4, 1))).alias("k")).first()
    assert (row.lo, row.up, row.st, row.none) == ("mixed case", "MIXED CASE", "CA", None)
    assert (row.second, row.missing, row.coord, row.n, row.k) == ("b", None, "1.5,-2", 12, "2016-04-01")


def test_first_match_top_k_union_and_keys(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "id int, k string")
    lookup = spark.createDataFrame([("x", "b", 2), ("x", "a", 1), ("y", "c", 5)], "k string, v string, o int")
    got = sorted(tuple(r) for r in join_first_match(left, lookup, [("k", "k")], ["v"], ["o"])
                 .select("id", "v").collect())
    assert got == [(1, "a"), (2, "c"), (3, None)]
    assert [r.id for r in top_k(left, [F.desc("id")], 2).collect()] == [3, 2]
    both = union_batches([left, spark.createDataFrame([(4,)], "id int")])
    assert both.count() == 4 and both.where("k IS NULL").count() == 2
    ids = key_unique(left, "uid")
    assert ids.select("uid").distinct().count() == 3
    assert next_key_start(spark.createDataFrame([], "id long"), "id") == 1
    assert next_key_start(left, "id") == 4


def test_align_and_reset_tables(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 9)], "id int, v string, extra int")
    assert align_to(df, ["v", "id", "missing"], {"missing": "int"}).columns == ["v", "id", "missing"]
    loc = str(tmp_path / "tables")
    reset_tables(spark, {"things_a": "id INT, v STRING"}, loc)
    spark.sql("INSERT INTO things_a VALUES (1, 'x')")
    reset_tables(spark, {"things_a": "id INT, v STRING"}, loc, drop=False)
    assert spark.table("things_a").count() == 1
    reset_tables(spark, {"things_a": "id INT, v STRING"}, loc)
    assert spark.table("things_a").count() == 0
    spark.sql("DROP TABLE things_a")


def test_table_checks_one_pass_with_key(spark):
    from starloom.operators.quality import TableChecks

    df = spark.createDataFrame([(1, None), (1, "a"), (2, "b"), (None, "c"), (None, "d")], "k int, v string")
    got = {r.check_name: (r.failures, r.passed) for r in
           TableChecks("t", df, counts={"null_v": F.col("v").isNull()}, duplicate_keys=["k"]).report().collect()}
    assert got == {"not_empty": (0, True), "null_v": (1, False), "unique_key": (1, False)}
    empty = spark.createDataFrame([], "k int, v string")
    got = {r.check_name: r.failures for r in TableChecks("e", empty, duplicate_keys=["k"]).report().collect()}
    assert got == {"not_empty": 1, "unique_key": 0}


def test_star_row_counts_filtered(spark):
    import os

    from starloom.plans.music.dimensions import star_row_counts

    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    every = {r.table_name: r.row_count for r in star_row_counts(spark, path).collect()}
    paid = {r.table_name: r.row_count for r in star_row_counts(spark, path, {"users": "level = 'paid'"}).collect()}
    assert paid["users"] < every["users"] and paid["songs"] == every["songs"]


def test_cleaning_and_relational_helpers(spark):
    from starloom.operators.cleaning import drop_nulls, fill_sentinels, filter_non_empty, label_case, project_rename
    from starloom.operators.relational import conditional_count, join_enrich_keys, join_star

    raw = spark.createDataFrame([(1, "x", None), (2, "", 3.0), (3, None, None)],
                                "`Median Age` int, `Foreign-born` string, v double")
    renamed = project_rename(raw, {"Foreign-born": "foreign_born", "Median Age": "median_age"})
    assert renamed.columns == ["foreign_born", "median_age"]
    assert filter_non_empty(renamed, "foreign_born").count() == 1
    filled = fill_sentinels(renamed, {"foreign_born": "Nil"})
    assert sorted(r.foreign_born for r in filled.collect()) == ["", "Nil", "x"]
    assert drop_nulls(raw, "any").count() == 1 and drop_nulls(raw, "all").count() == 3
    assert drop_nulls(raw, subset=["v"]).count() == 1
    labels = raw.select(label_case(F.col("v") > 1, "invalid", "valid").alias("l")).collect()
    assert sorted(r.l for r in labels) == ["invalid", "valid", "valid"]
    counted = raw.agg(conditional_count(F.col("v").isNull()).alias("n")).first().n
    empty = raw.where("false").agg(conditional_count(F.col("v").isNull()).alias("n")).first().n
    assert (counted, empty) == (2, None)

    fact = spark.createDataFrame([(1, "A"), (2, "A"), (3, "Z"), (4, None)], "id int, code string")
    attrs = spark.createDataFrame([("A", "alpha")], "code string, name string")
    keys = sorted((r.code, r.name) for r in join_enrich_keys(fact, "code", "code", attrs, "code").collect()
                  if r.code is not None)
    assert keys == [("A", "alpha"), ("Z", None)]
    starred = join_star(fact, [(attrs, "code")])
    assert sorted(r.id for r in starred.collect()) == [1, 2]


def test_command_line_runs_a_job(spark, tmp_path):
    import os

    from starloom.__main__ import main

    out = str(tmp_path / "artists")
    main(["plans.music.reports.top_artists", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 5


def test_star_report_names_every_failed_check(spark):
    import pytest

    from starloom.operators.quality import enforce
    from starloom.plans.arrivals.checks import star_report

    fact = spark.createDataFrame([(1, "AB"), (2, "ZZ")], "Tourist_id long, AddressTo string")
    state = spark.createDataFrame([("AB",), (None,)], "AddressTo string")
    tourist = spark.createDataFrame([(1,), (1,)], "Tourist_id long")
    airport = spark.createDataFrame([], "airport_id long")
    dates = spark.createDataFrame([("2016-04-01",), ("2016-04-01",), ("2016-04-02",)], "arrivedate_id string")
    report = star_report({"fact": fact, "state": state, "tourist": tourist, "airport": airport,
                          "arrival_date": dates})
    got = {(r.table_name, r.check_name): r.failures for r in report.collect()}
    assert got == {("fact", "not_empty"): 0, ("state", "not_empty"): 0, ("state", "null_key"): 1,
                   ("tourist", "not_empty"): 0, ("tourist", "unique_key"): 1, ("airport", "not_empty"): 1,
                   ("arrival_date", "not_empty"): 0, ("arrival_date", "unique_key"): 1, ("fact", "orphan_state"): 1}
    with pytest.raises(RuntimeError) as err:
        enforce(report)
    for name in ("state.null_key", "tourist.unique_key", "airport.not_empty", "arrival_date.unique_key",
                 "fact.orphan_state"):
        assert name in str(err.value)


def test_regrain_and_cast_columns(spark):
    from starloom.operators.cleaning import cast_columns, regrain

    df = spark.createDataFrame([("a", 1, 2.0), ("a", None, 4.0), ("b", 5, None)], "k string, n int, m double")
    got = sorted(tuple(r) for r in regrain(df, ["k"], sums=["n"], means=["m"], rename={"k": "key"}).collect())
    assert got == [("a", 1, 3.0), ("b", 5, None)]
    text = spark.createDataFrame([("11.0", "x", "2016-04-01"), ("", "7", "nope"), ("NaN", None, None)],
                                 "a string, b string, d string")
    cast = cast_columns(text, {"a": "int", "b": "long", "d": "date"})
    assert [tuple(r) for r in cast.collect()] == [
        (11, None, __import__("datetime").date(2016, 4, 1)), (None, 7, None), (None, None, None)]
