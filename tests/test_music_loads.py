"""Music load jobs against SQL statements of their results, plus rerun and merge properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans.music import loads as ld
from starloom.plans.music import model as m
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir

CASES = [
    ("music_rowstore_load", ld.music_rowstore_load, ld.MUSIC_ROWSTORE_LOAD_SQL, False),
    ("music_lake_load", ld.music_lake_load, ld.MUSIC_LAKE_LOAD_SQL, False),
    ("songplays_hashed", ld.songplays_hashed, ld.SONGPLAYS_HASHED_SQL, False),
    ("music_period_load", ld.music_period_load, ld.MUSIC_PERIOD_LOAD_SQL, False),
    ("dimensions_not_empty_check", ld.dimensions_not_empty_check, ld.DIMENSIONS_NOT_EMPTY_CHECK_SQL, False),
    ("music_backfill", ld.music_backfill, ld.MUSIC_BACKFILL_SQL, False),
    ("songplay_sequence_keys", ld.songplay_sequence_keys, ld.SONGPLAY_SEQUENCE_KEYS_SQL, False),
    ("users_upsert", ld.users_upsert, ld.USERS_UPSERT_SQL, False),
    ("songplay_orphan_users", ld.songplay_orphan_users, ld.SONGPLAY_ORPHAN_USERS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, fn, sql, ordered):
    path = sf_dir(folder)
    got = rows_of_spark(fn(spark, path))
    want = rows_of_duck(duck_for(path), sql)
    assert_same_rows(got, want, ordered=ordered)


def test_period_rerun_changes_nothing(spark, tmp_path):
    path = sf_dir("sf0.001")
    store = ld.run_periods(spark, path, str(tmp_path / "store"))
    before = {t: sorted(rows_of_spark(store.read(t)), key=repr) for t in ("songplays", "users")}
    catalog = m.read_catalog(spark, path)
    ld.load_period(store, f"{path}/play_log.parquet", catalog, 2018, 12)
    after = {t: sorted(rows_of_spark(store.read(t)), key=repr) for t in ("songplays", "users")}
    assert before == after


def test_period_rejects_unknown_format_before_changes(spark, tmp_path):
    path = sf_dir("sf0.001")
    store = ld.PeriodStore(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError):
        ld.load_period(store, f"{path}/play_log.parquet", m.read_catalog(spark, path), 2018, 11, fmt="xml")
    with pytest.raises(ValueError):
        ld.load_period(store, f"{path}/play_log.parquet", m.read_catalog(spark, path), 2018, 11, mode="upsert")
    assert store.read("songplays") is None
    assert not (tmp_path / "store").exists()


def test_backfill_twice_same_rows(spark, tmp_path):
    path = sf_dir("sf0.001")
    out = str(tmp_path / "bf")
    once = sorted(rows_of_spark(ld.music_backfill(spark, path, out_dir=out)), key=repr)
    plays = m.unique_lines(m.plays(m.read_log(spark, path))).withColumn("load_date", ld.file_date())
    rows = m.hashed_fact(plays, m.read_catalog(spark, path), extra=["itemInSession", "file_name", "line_no",
                                                                     "load_date"])
    ld.backfill(spark, f"{out}/songplays", rows, "2018-11-10", "2018-11-20")
    twice = sorted(rows_of_spark(spark.read.parquet(f"{out}/songplays").select(
        *ld.HASHED_COLUMNS, F.col("load_date").cast("date"))), key=repr)
    assert once == twice


def test_sequence_keys_dense_and_ordered(spark):
    keys = ld.songplay_sequence_keys(spark, sf_dir("sf0.01"))
    stats = keys.agg(F.min("songplay_id"), F.max("songplay_id"), F.count("*"),
                     F.count_distinct("songplay_id")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    nov_max = keys.where(F.col("file_name").startswith("log_data/2018/11/")).agg(F.max("songplay_id")).first()[0]
    dec_min = keys.where(F.col("file_name").startswith("log_data/2018/12/")).agg(F.min("songplay_id")).first()[0]
    assert nov_max < dec_min


def test_period_load_from_json_files_equals_parquet(spark, tmp_path):
    path = sf_dir("sf0.001")
    log = m.read_log(spark, path)
    json_dir = str(tmp_path / "log_json")
    log.write.mode("overwrite").json(json_dir)
    catalog = m.read_catalog(spark, path)
    from_json = ld.PeriodStore(spark, str(tmp_path / "j"))
    from_parquet = ld.PeriodStore(spark, str(tmp_path / "p"))
    for year, month in ld.PERIODS:
        ld.load_period(from_json, json_dir, catalog, year, month, fmt="json")
        ld.load_period(from_parquet, f"{path}/play_log.parquet", catalog, year, month)
    for table in ("songplays", "users"):
        assert_same_rows(rows_of_spark(from_json.read(table)), rows_of_spark(from_parquet.read(table)))


def test_runs_in_new_processes_carry_on(spark, tmp_path):
    path, root = sf_dir("sf0.001"), tmp_path / "store"
    catalog, log = m.read_catalog(spark, path), f"{path}/play_log.parquet"
    november = ld.load_period(ld.PeriodStore(spark, str(root)), log, catalog, 2018, 11).count()
    files = {f.name: f.stat().st_mtime_ns for f in (root / "songplays").glob("*.parquet")}
    both = ld.load_period(ld.PeriodStore(spark, str(root)), log, catalog, 2018, 12)
    assert both.count() == ld.music_period_load(spark, path).count() > november
    assert files.items() <= {f.name: f.stat().st_mtime_ns for f in (root / "songplays").glob("*.parquet")}.items()
    replaced = ld.load_period(ld.PeriodStore(spark, str(root)), log, catalog, 2018, 11, mode="truncate_insert")
    assert replaced.count() == november


def test_backfill_empties_a_date_without_files(spark, tmp_path):
    path, out = sf_dir("sf0.001"), str(tmp_path / "bf")
    ld.music_backfill(spark, path, out_dir=out)
    plays = m.unique_lines(m.plays(m.read_log(spark, path))).withColumn("load_date", ld.file_date())
    rows = m.hashed_fact(plays, m.read_catalog(spark, path), extra=["itemInSession", "file_name", "line_no", "load_date"])
    before = {r[0]: r[1] for r in spark.read.parquet(f"{out}/songplays").groupBy(F.col("load_date").cast("string")).count().collect()}
    ld.backfill(spark, f"{out}/songplays", rows.where("load_date <> '2018-11-15'"), "2018-11-10", "2018-11-20")
    after = {r[0]: r[1] for r in spark.read.parquet(f"{out}/songplays").groupBy(F.col("load_date").cast("string")).count().collect()}
    assert before.pop("2018-11-15") and after == before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_warehouse_fact_matches_sql_and_is_numbered_from_zero(spark, folder):
    path = sf_dir(folder)
    fact = ld.music_warehouse_load(spark, path)
    assert fact.columns == ld.HASHED_COLUMNS
    assert sorted(r[0] for r in fact.select("songplay_id").collect()) == list(range(fact.count()))
    assert_same_rows(rows_of_spark(fact.drop("songplay_id")), rows_of_duck(duck_for(path), ld.MUSIC_WAREHOUSE_LOAD_SQL))
