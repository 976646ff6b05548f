"""Physical plans: no Python UDFs, no cross products, filters and column pruning reach the scan."""

from __future__ import annotations

import pytest

from starloom.plans.arrivals import reports as rp
from starloom.plans.arrivals import star as st
from starloom.plans.music import activity as a
from starloom.plans.music import dimensions as d
from starloom.plans.music import reports as r
from tests.conftest import sf_dir

JOBS = [r.top_songs_by_listeners, r.top_artists, r.unmatched_plays, d.user_dimension, a.session_summary,
        a.plan_upgrades, a.approx_song_listeners, st.tourist_dimension, st.state_dimension, rp.arrivals_by_port_month,
        rp.overstays]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_no_cross_product(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_play_filter_and_pruning_reach_scan(spark):
    plan = _plan(d.user_dimension(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "userAgent" not in scan and "registration" not in scan


def test_colocated_fact_and_tourist_join_without_shuffle(spark, tmp_path):
    from starloom.plans.arrivals import checks as ck

    plan = _plan(ck.arrivals_colocated_layout(spark, sf_dir("sf0.01"), buckets=4, out_dir=str(tmp_path / "lay")))
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("BroadcastHashJoin") == 3
    assert "Bucketed: true" in _formatted(ck.arrivals_colocated_layout(spark, sf_dir("sf0.001"), buckets=4,
                                                                       out_dir=str(tmp_path / "lay2")))


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("job", [r.top_songs_by_listeners, d.user_dimension, a.plan_upgrades, st.airport_dimension],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, job):
    from tests.conftest import assert_same_rows, rows_of_spark

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows_of_spark(job(spark, sf_dir("odd"))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(results[0], results[1])


def test_lookups_push_their_key_to_the_scan(spark, capsys):
    from starloom.plans.music import query_tables as qt

    for df, key in ((qt.song_at_position(spark, sf_dir("sf0.001"), 5, 1), "EqualTo(sessionId,5)"),
                    (qt.song_listeners(spark, sf_dir("sf0.001"), "A title"), "EqualTo(song,A title)")):
        df.explain("formatted")
        assert key in capsys.readouterr().out
