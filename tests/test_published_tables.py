"""The published star's dictionary and the ledger of scheduled runs, against SQL."""

from __future__ import annotations

import duckdb
import pytest

from starloom.plans.arrivals import constraints as k
from starloom.plans.arrivals import dictionary as d
from starloom.plans.arrivals import star as s
from starloom.plans.music import loads as ld
from starloom.plans.music import model as m
from starloom.streaming import log_stream as ls
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir

STAR_SQL = {"fact": s.ARRIVALS_FACT_SQL, "state": s.STATE_DIMENSION_SQL, "tourist": s.TOURIST_DIMENSION_SQL,
            "airport": s.AIRPORT_DIMENSION_SQL, "arrival_date": s.ARRIVAL_DATE_DIMENSION_SQL}


def _described(con: duckdb.DuckDBPyConnection, table: str) -> list[tuple]:
    con.execute(f"CREATE OR REPLACE TEMP TABLE t AS {STAR_SQL[table]}")
    columns = con.execute("DESCRIBE t").fetchall()
    value = lambda c: f"round({c[0]}, 6)" if c[1] == "DOUBLE" else c[0]
    shift = 2 if table == "fact" else 1  # its first column, the key, has no SQL
    return [(table, c[0], i + shift, *con.execute(f"SELECT count(*), count(*) - count({c[0]}), count(DISTINCT {value(c)}) FROM t").fetchone())
            for i, c in enumerate(columns)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dictionary_counts_and_second_publication(spark, folder):
    path = sf_dir(folder)
    got = sorted(tuple(r) for r in d.arrivals_star_dictionary(spark, path).collect())
    con = duck_for(path)
    want = sorted(row for table in STAR_SQL for row in _described(con, table))
    key = [r for r in got if r[1] == "arrive_id"]
    assert len(got) == 55 and key[0][3] == key[0][5]
    assert [r for r in got if r[1] != "arrive_id"] == want
    assert sorted(tuple(r) for r in d.arrivals_star_dictionary(spark, path).collect()) == got
    assert spark.sql("SELECT count(*) FROM arrivals_fact").first()[0] == key[0][3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_of_four_runs(spark, folder):
    path = sf_dir(folder)
    rows = rows_of_spark(ld.music_load_ledger(spark, path))
    assert_same_rows(rows, rows_of_duck(duck_for(path), ld.MUSIC_LOAD_LEDGER_SQL))
    assert sorted(rows)[2][5] == 0


def test_a_closed_hourly_stream_refuses_later_files(spark, tmp_path):
    log = spark.read.parquet(f"{sf_dir('sf0.001')}/play_log.parquet")
    run = lambda: ls.ingest_hourly_plays(spark, f"{tmp_path}/landing", f"{tmp_path}/store", f"{tmp_path}/checkpoint")
    log.where("file_name like '%2018-11%'").write.json(f"{tmp_path}/landing/november")
    ls.close_hourly_stream(spark, f"{tmp_path}/landing")
    run()
    log.where("file_name like '%2018-12%'").write.json(f"{tmp_path}/landing/december")
    with pytest.raises(ls.StreamClosed):
        run()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_constraint_report_counts_broken_rules(spark, folder):
    path = sf_dir(folder)
    got = {tuple(r)[:3]: r.violations for r in k.arrivals_constraint_report(spark, path).collect()}
    assert len(got) == 34
    con = duck_for(path)
    for table, sql in STAR_SQL.items():
        con.execute(f"CREATE OR REPLACE TEMP TABLE t AS {sql}")
        for (name, column, rule), violations in got.items():
            if name == table and column != "arrive_id":
                repeated = f"{column} IN (SELECT {column} FROM t GROUP BY 1 HAVING count(*) > 1)"
                broken = {"width": f"strlen({column}) > {k.WIDTHS.get(column)}", "not_null": f"{column} IS NULL", "unique": repeated,
                          "primary_key": f"{column} IS NULL OR {repeated}"}[rule]
                assert violations == con.execute(f"SELECT count(*) FROM t WHERE {broken}").fetchone()[0], (table, column, rule)


def test_repeated_and_missing_keys_count_every_row(spark):
    df = spark.createDataFrame([(1, "a", "x"), (1, "b", "yyy"), (None, "b", None), (2, None, "ää")], "id int, name string, note string")
    got = {(r.column_name, r.rule): r.violations for r in k.constraint_violations(df, "t", "id", ["note"], ["name"], {"note": 2}).collect()}
    assert got == {("id", "primary_key"): 3, ("note", "not_null"): 1, ("note", "width"): 2, ("name", "unique"): 2}


def test_period_load_moves_plays_only_to_merge_them(spark, tmp_path, monkeypatch):
    path, merge, plans = sf_dir("sf0.001"), ld.merge_hashed, []

    def noted(target, rows, *more):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return merge(target, rows, *more)

    monkeypatch.setattr(ld, "merge_hashed", noted)
    ld.load_period(ld.PeriodStore(spark, str(tmp_path)), f"{path}/play_log.parquet", m.read_catalog(spark, path), 2018, 11)
    assert plans and not any("Repartition" in p or "InMemoryRelation" in p for p in plans)
