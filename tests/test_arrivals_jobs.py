"""Arrival jobs whose output is open in part: cleaned arrivals and temperatures, lake outputs, stay quantiles."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starloom.plans.arrivals import checks
from starloom.plans.arrivals import cleaning as cl
from starloom.plans.arrivals import reports as rp
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir


def test_clean_arrivals_one_row_per_air_record(spark):
    path = sf_dir("odd")
    got = cl.clean_arrivals(spark, path)
    assert len(cl.CLEAN_ARRIVAL_COLUMNS) == 28
    assert got.columns == cl.CLEAN_ARRIVAL_COLUMNS + ["year", "month"]
    con = duck_for(path)
    want = con.execute("SELECT count(DISTINCT cicid) FROM arrival_records "
                       "WHERE i94mode = 1 AND coalesce(i94bir, 0) >= 0").fetchall()[0][0]
    assert got.count() == want == got.select("cicid").distinct().count()
    kept = {r.cicid: r.arrival_flag for r in got.select("cicid", "arrival_flag").collect()}
    latest = dict(con.execute("""
        SELECT CAST(cicid AS BIGINT), coalesce(entdepa, 'Nil') FROM (
          SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY _c0 DESC) AS rn FROM arrival_records
          WHERE i94mode = 1 AND coalesce(i94bir, 0) >= 0) WHERE rn = 1""").fetchall())
    assert kept == latest
    assert got.where(F.col("age") < 0).count() == 0
    assert got.where(F.col("mode") != "Air").count() == 0


def test_clean_temperatures_rows_and_unique_ids(spark):
    path = sf_dir("odd")
    got = cl.clean_temperatures(spark, path)
    assert got.select("id").distinct().count() == got.count()
    assert_same_rows(rows_of_spark(got.drop("id")), rows_of_duck(duck_for(path), cl.CLEAN_TEMPERATURES_ROWS_SQL))


def test_lake_clean_writes_four_tables(spark, tmp_path):
    path = sf_dir("sf0.01")
    out = str(tmp_path / "lake")
    summary = {r.table_name: r.rows for r in cl.arrivals_lake_clean(spark, path, out).collect()}
    assert set(summary) == {"arrivals", "airports", "demographics", "temperatures"}
    for name, rows in summary.items():
        assert spark.read.parquet(f"{out}/{name}").count() == rows > 0


def test_stay_quantiles_within_one_percent_of_rank(spark):
    path = sf_dir("sf0.01")
    got = {r.visa: r for r in rp.approx_stay_quantiles(spark, path).collect()}
    con = duck_for(path)
    rows = con.execute("""
        WITH air AS (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY _c0 DESC) AS rn
                         FROM arrival_records WHERE i94mode = 1 AND coalesce(i94bir, 0) >= 0) WHERE rn = 1),
        visa AS (SELECT TRY_CAST(code AS DOUBLE) AS code, min(label) AS label FROM code_labels
                 WHERE codebook = 'visa' GROUP BY 1)
        SELECT coalesce(v.label, 'No record'), CAST(floor(depdate) - floor(arrdate) AS DOUBLE)
        FROM air a LEFT JOIN visa v ON v.code = a.i94visa
        WHERE depdate IS NOT NULL AND depdate <> 0 AND depdate >= arrdate""").fetchall()
    groups: dict[str, list[float]] = {}
    for visa, days in rows:
        groups.setdefault(visa, []).append(days)
    assert set(got) == set(groups)
    for visa, values in groups.items():
        values.sort()
        n = len(values)
        assert got[visa].stays == n
        for q, v in ((0.5, got[visa].p50), (0.9, got[visa].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_quality_report_without_air_arrivals_names_the_failed_checks(spark, tmp_path):
    path = sf_dir("sf0.001")
    for name in ("code_labels", "airport_codes", "city_demographics", "land_temperatures", "gazetteer"):
        spark.read.parquet(f"{path}/{name}.parquet").write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    spark.read.parquet(f"{path}/arrival_records.parquet").where("i94mode = 2").write.parquet(str(tmp_path / "in" / "arrival_records.parquet"))
    with pytest.raises(Exception, match="fact.*not_empty"):
        checks.load_quality_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / "report")).where("not passed").count() > 0
