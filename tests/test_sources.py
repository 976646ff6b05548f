"""Scans, sinks and load modes: exact round trips over files the tests write."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.quality import check_contract
from starloom.operators.relational import join_tuple_in
from starloom.sources import files as fs
from starloom.sources import sinks as sk


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_tree_scan_lines_and_malformed(spark, tmp_path):
    root = str(tmp_path / "log_data")
    # Made-up log lines; the second file holds one line that is not JSON.
    _write(f"{root}/2018/11/a-events.json", ['{"userId": "1", "ts": 5}', '{"userId": "2", "ts": 6}'])
    _write(f"{root}/2018/12/b-events.json", ['{"userId": "3", "ts": 7}', '{bad'])
    _write(f"{root}/2018/12/notes.txt", ["ignored"])
    schema = "userId string, ts long"
    rows = fs.scan_tree(spark, root, "*.json", "json", schema, mode="DROPMALFORMED")
    got = sorted((r.file_name.rsplit("/", 1)[1], r.userId) for r in rows.collect())
    assert got == [("a-events.json", "1"), ("a-events.json", "2"), ("b-events.json", "3")]
    assert fs.scan_json(spark, f"{root}/*/*/*.json", schema, drop_malformed=True).count() == 3
    lines = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in fs.scan_lines(spark, root, "*.json").collect()}
    assert lines[("b-events.json", 2)] == "{bad" and len(lines) == 4
    manifest = fs.file_manifest(spark, root, "*.json").collect()
    assert len(manifest) == 2 and all(r.length > 0 for r in manifest)


def test_ignorecase_typed_json_and_load_errors(spark, tmp_path):
    root = str(tmp_path / "events")
    _write(f"{root}/x.json", ['{"UserID": "7", "Level": "paid"}', '{bad', '{"userid": "x7", "level": "free"}'])
    schema = T.StructType([T.StructField("userid", T.LongType()), T.StructField("level", T.StringType())])
    got = sorted(((r.line_no, r.userid, r.level) for r in fs.scan_json_ignorecase(spark, root, schema).collect()),
                 key=repr)
    assert got == [(1, 7, "paid"), (2, None, None), (3, None, "free")]
    errors = sorted(((r.line_no, r.column_name, r.value, r.reason) for r in
                     fs.load_errors(fs.scan_lines(spark, root), schema, "staging_events").collect()), key=repr)
    assert errors == [(2, None, "{bad", "malformed record"), (3, "userid", "x7", "not a bigint")]


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up rows with awkward text: trailing spaces, quotes, commas, line breaks, non-ASCII, empty and NULL.
    rows = [("Ann ", 'say "hi", ok', 1), ("Zoë", "two\nlines", 2), ("", None, None)]
    df = spark.createDataFrame(rows, "a string, b string, n int")
    out = str(tmp_path / "csv")
    sk.sink_csv(df, out, quote_all=True, null_value=sk.NULL_MARKER)
    back = sk.scan_csv_typed(spark, out, "a string, b string, n int", null_value=sk.NULL_MARKER)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    header = fs.scan_csv_header(spark, out)
    assert header.columns == ["a", "b", "n"]
    positional = fs.scan_csv_positional(spark, out, {2: ("n", "int"), 0: ("a", "string")}, "*.csv")
    picked = {r.n: r.a for r in positional.collect()}
    assert picked[1] == "Ann " and picked[2] == "Zoë" and len(picked) == 3


def test_parquet_by_name_and_dynamic_partitions(spark, tmp_path):
    out = str(tmp_path / "p")
    df = spark.createDataFrame([(1, "x", 2016), (2, "y", 2017)], "id int, State string, year int")
    sk.sink_partitioned(df, out, ["year"])
    sk.sink_partitioned(spark.createDataFrame([(3, "z", 2017)], "id int, State string, year int"), out, ["year"],
                        dynamic=True)
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("state", T.StringType()),
                           T.StructField("id", T.LongType()), T.StructField("extra", T.StringType())])
    got = sorted(tuple(r) for r in fs.scan_parquet_by_name(spark, out, schema).collect())
    assert got == [(2016, "x", 1, None), (2017, "z", 3, None)]


def test_load_modes(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([(1, "a")], "id int, v string")
    sk.load_table(spark, a, path, "truncate_insert")
    sk.load_table(spark, spark.createDataFrame([(2, "b", "extra")], "id int, v string, w string"), path,
                  "staged_append", columns=["id", "v"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b")]
    assert [tuple(r) for r in sk.load_table(spark, a, path, "truncate_insert").collect()] == [(1, "a")]
    with pytest.raises(ValueError):
        sk.load_table(spark, a, path, "merge")
    with pytest.raises(ValueError):
        fs.check_format("xml")


def test_query_table_layout_keeps_keys_together_and_sorted(spark):
    rows = [(s, i) for s in (1, 1, 1, 2, 3) for i in range(40)]
    df = spark.createDataFrame(rows, "s int, i int")
    parts = sk.layout_query_table(df, ["s"], ["i"], partitions=4).rdd.glom().collect()
    flat = [tuple(r) for p in parts for r in p]
    assert flat == sorted(flat)


def test_contract_and_tuple_in(spark):
    df = spark.createDataFrame([(1, "ab"), (1, "abcdef"), (None, "x")], "k int, t string")
    got = {r.check_name: r.failures for r in check_contract(df, "t", not_null=["k"], unique=[["k"]],
                                                            max_bytes={"t": 4}).collect()}
    assert got == {"not_null:k": 1, "max_bytes:t": 1, "unique:k": 1}
    tuples = spark.createDataFrame([(1, "ab")], "k int, t string")
    assert [tuple(r) for r in join_tuple_in(df, tuples, ["k", "t"]).collect()] == [(1, "ab")]
    views = sk.sql_over_views(spark, {"things": df}, "SELECT count(*) AS n FROM things WHERE k IS NULL")
    assert views.first().n == 1


def test_csv_with_several_header_lines(spark, tmp_path):
    root = str(tmp_path / "demo")
    # Made-up export: two lines of notes and a header before the rows, ';'-separated.
    _write(f"{root}/a.csv", ["exported 2016", "City;Count", "x;y", "Elm;3", "Oak;not a number"])
    got = sorted((r.line_no, r.city, r.n) for r in
                 fs.scan_csv_skip_lines(spark, root, "city string, n int", skip=3, sep=";").collect())
    assert got == [(4, "Elm", 3), (5, "Oak", None)]


def test_song_records_tree_round_trip(spark, tmp_path):
    import json

    from starloom.plans.music import model as m
    from tests.conftest import assert_same_rows, rows_of_spark, sf_dir

    catalog = m.read_catalog(spark, sf_dir("sf0.001"))
    root = tmp_path / "records"
    for row in catalog.collect():
        record = row.asDict()
        target = root / record.pop("file_name")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(json.dumps(record) + "\n", encoding="utf-8")
    schema = ("num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
              "artist_location string, artist_name string, song_id string, title string, duration double, year int")
    scanned = fs.scan_tree(spark, str(root), "*.json", "json", schema)
    prefix = "file:" + str(root) + "/"
    relative = scanned.withColumn("file_name", F.expr(f"substring(file_name, {len(prefix) + 1})"))
    assert_same_rows(rows_of_spark(m.song_dimension(relative)), rows_of_spark(m.song_dimension(catalog)))
    assert_same_rows(rows_of_spark(m.artist_dimension(relative)), rows_of_spark(m.artist_dimension(catalog)))
