"""Arrival cleaning, star, reports and checks against SQL statements of the same results."""

from __future__ import annotations

import pytest

from starloom.plans.arrivals import checks as ck
from starloom.plans.arrivals import cleaning as cl
from starloom.plans.arrivals import reports as rp
from starloom.plans.arrivals import star as st
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir

CASES = [
    ("clean_arrivals", cl.clean_arrivals, cl.CLEAN_ARRIVALS_SQL, False),
    ("clean_airports", cl.clean_airports, cl.CLEAN_AIRPORTS_SQL, False),
    ("prepare_airports", cl.prepare_airports, cl.PREPARE_AIRPORTS_SQL, False),
    ("clean_demographics", cl.clean_demographics, cl.CLEAN_DEMOGRAPHICS_SQL, False),
    ("state_dimension", st.state_dimension, st.STATE_DIMENSION_SQL, False),
    ("tourist_dimension", st.tourist_dimension, st.TOURIST_DIMENSION_SQL, False),
    ("airport_dimension", st.airport_dimension, st.AIRPORT_DIMENSION_SQL, False),
    ("arrival_date_dimension", st.arrival_date_dimension, st.ARRIVAL_DATE_DIMENSION_SQL, False),
    ("arrivals_in_month", rp.arrivals_in_month, rp.ARRIVALS_IN_MONTH_SQL, True),
    ("arrivals_with_update", rp.arrivals_with_update, rp.ARRIVALS_WITH_UPDATE_SQL, True),
    ("invalid_stays", rp.invalid_stays, rp.INVALID_STAYS_SQL, True),
    ("overstays", rp.overstays, rp.OVERSTAYS_SQL, False),
    ("decode_arrival_codes", rp.decode_arrival_codes, rp.DECODE_ARRIVAL_CODES_SQL, False),
    ("arrivals_by_port_month", rp.arrivals_by_port_month, rp.ARRIVALS_BY_PORT_MONTH_SQL, False),
    ("state_arrival_rates", rp.state_arrival_rates, rp.STATE_ARRIVAL_RATES_SQL, False),
    ("duplicate_record_ids", ck.duplicate_record_ids, ck.DUPLICATE_RECORD_IDS_SQL, False),
    ("missing_destination_rows", ck.missing_destination_rows, ck.MISSING_DESTINATION_ROWS_SQL, False),
    ("invalid_stay_count_check", ck.invalid_stay_count_check, ck.INVALID_STAY_COUNT_CHECK_SQL, False),
    ("fact_row_count_check", ck.fact_row_count_check, ck.FACT_ROW_COUNT_CHECK_SQL, False),
    ("arrival_null_profile", ck.arrival_null_profile, ck.ARRIVAL_NULL_PROFILE_SQL, False),
    ("arrival_load_errors", ck.arrival_load_errors, ck.ARRIVAL_LOAD_ERRORS_SQL, False),
    ("load_quality_report", ck.load_quality_report, ck.LOAD_QUALITY_REPORT_SQL, False),
    ("arrivals_foreign_key_report", ck.arrivals_foreign_key_report, ck.ARRIVALS_FOREIGN_KEY_REPORT_SQL, False),
    ("arrivals_colocated_layout", ck.arrivals_colocated_layout, ck.ARRIVALS_COLOCATED_LAYOUT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, fn, sql, ordered):
    path = sf_dir(folder)
    got = rows_of_spark(fn(spark, path))
    want = rows_of_duck(duck_for(path), sql)
    assert_same_rows(got, want, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_matches_sql_and_has_unique_keys(spark, folder):
    path = sf_dir(folder)
    fact = st.arrivals_warehouse_load(spark, path)
    assert fact.columns == st.FACT_COLUMNS
    assert fact.where("arrive_id IS NOT NULL").select("arrive_id").distinct().count() == fact.count()
    assert_same_rows(rows_of_spark(fact.drop("arrive_id")), rows_of_duck(duck_for(path), st.ARRIVALS_FACT_SQL))
