"""Level history and weekly retention, against SQL and against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans.music import activity as a
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir

CASES = [
    ("user_level_history", a.user_level_history, a.USER_LEVEL_HISTORY_SQL),
    ("listener_retention", a.listener_retention, a.LISTENER_RETENTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, fn, sql):
    path = sf_dir(folder)
    assert_same_rows(rows_of_spark(fn(spark, path)), rows_of_duck(duck_for(path), sql))


def _at(day: int, hour: int = 0) -> int:
    return int(dt.datetime(2018, 11, day, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _write_log(spark, folder, rows):
    """A made-up log: (userId, level, page, ts), one line each in one file."""
    log = [(u, level, page, ts, 1, i, "log_data/2018/11/2018-11-05-events.json", i + 1)
           for i, (u, level, page, ts) in enumerate(rows)]
    schema = ("userId string, level string, page string, ts long, sessionId long, itemInSession int, "
              "file_name string, line_no long")
    # the first line is delivered twice
    spark.createDataFrame(log + log[:1], schema).write.parquet(f"{folder}/play_log.parquet")
    return str(folder)


def test_periods_continue_across_chunks_and_number_from_one(spark, tmp_path):
    levels = ["free"] * 20 + ["paid"] * 20 + ["free"]
    path = _write_log(spark, tmp_path, [("7", level, "NextSong" if i % 2 == 0 else "Home", _at(5) + i)
                                        for i, level in enumerate(levels)] + [("", "free", "Home", _at(5))])
    got = sorted((r.user_id, r.period, r.level, r.plays, r.is_current) for r in a.user_level_history(spark, path).collect())
    assert got == [("7", 1, "free", 10, False), ("7", 2, "paid", 10, False), ("7", 3, "free", 1, True)]


def test_retention_counts_silent_weeks_as_zero(spark, tmp_path):
    # weeks of Monday 5, 12 and 19 November; user 1 skips the second, user 2 starts on its last Sunday hour
    path = _write_log(spark, tmp_path, [("1", "free", "NextSong", _at(5)), ("1", "free", "NextSong", _at(19)),
                                        ("2", "free", "NextSong", _at(18, 23)), ("3", "free", "Home", _at(5))])
    first, second = dt.date(2018, 11, 5), dt.date(2018, 11, 12)
    got = sorted(tuple(r) for r in a.listener_retention(spark, path).collect())
    assert got == [(first, 0, 1, 1, 1.0), (first, 1, 1, 0, 0.0), (first, 2, 1, 1, 1.0), (second, 0, 1, 1, 1.0), (second, 1, 1, 0, 0.0)]
