"""Field names that differ only by case, bare words in address texts, and damaged log lines; all made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import address_field
from starloom.plans.music.intake import load_raw_log
from starloom.sources.files import load_errors, scan_json_ignorecase, scan_lines

SCHEMA = T.StructType([T.StructField("userId", T.StringType()), T.StructField("ts", T.LongType())])


def test_first_of_keys_that_differ_by_case_wins(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"userId": "1", "USERID": "2", "TS": 5}\n{"USERid": "3", "ts": "x"}\n')
    got = scan_json_ignorecase(spark, str(tmp_path), SCHEMA).orderBy("line_no").collect()
    assert [(r.line_no, r.userId, r.ts) for r in got] == [(1, "1", 5), (2, "3", None)]
    errors = load_errors(scan_lines(spark, str(tmp_path)), SCHEMA, "events").collect()
    assert [(r.line_no, r.column_name, r.value) for r in errors] == [(2, "ts", "x")]


def test_address_with_bare_words(spark):
    texts = ["{'city': 'Rome', 'road': None}", "{'road': None, 'open': True, 'city': 'None Such'}", "{'city': None}", None]
    rows = spark.createDataFrame([(t,) for t in texts], "a string").select(address_field(F.col("a"))).collect()
    assert [r[0] for r in rows] == ["rome", "none such", "Nil", "Nil"]


def test_damaged_lines_go_to_quarantine_with_their_text(spark, tmp_path):
    lines = ['f\t1\t{"USERID": "7", "Length": 1.25, "song": "a\\tb"}', 'f\t2\t{"userId": "7", "so', 'f\t3\t']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "log.txt").write_text("\n".join(lines))
    got = load_raw_log(spark, f"{tmp_path}/in", f"{tmp_path}/tables").orderBy("line_no").collect()
    assert [(r.line_no, r.outcome, r.userId, r.length, r.song) for r in got] == [
        (1, "staged", "7", 1.25, "a\tb"), (2, "rejected", None, None, None), (3, "rejected", None, None, None)]
    rejected = spark.read.parquet(f"{tmp_path}/tables/outcome=rejected").orderBy("line_no").collect()
    assert [r.raw for r in rejected] == ['{"userId": "7", "so', ""]
