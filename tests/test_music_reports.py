"""Music reports against their SQL statement of the same result, on regular and odd tables."""

from __future__ import annotations

import pytest

from starloom.plans.music import reports as r
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir

CASES = [
    ("top_songs_by_listeners", r.top_songs_by_listeners, r.TOP_SONGS_BY_LISTENERS_SQL, True),
    ("top_songs_by_level", r.top_songs_by_level, r.TOP_SONGS_BY_LEVEL_SQL, True),
    ("top_locations", r.top_locations, r.TOP_LOCATIONS_SQL, True),
    ("songs_per_user", r.songs_per_user, r.SONGS_PER_USER_SQL, True),
    ("unmatched_plays", r.unmatched_plays, r.UNMATCHED_PLAYS_SQL, False),
    ("plays_by_level", r.plays_by_level, r.PLAYS_BY_LEVEL_SQL, False),
    ("traffic_by_hour", r.traffic_by_hour, r.TRAFFIC_BY_HOUR_SQL, True),
    ("top_artists", r.top_artists, r.TOP_ARTISTS_SQL, True),
    ("play_length_mismatches", r.play_length_mismatches, r.PLAY_LENGTH_MISMATCHES_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, fn, sql, ordered):
    d = sf_dir(folder)
    got = rows_of_spark(fn(spark, d))
    want = rows_of_duck(duck_for(d), sql)
    assert_same_rows(got, want, ordered=ordered)
