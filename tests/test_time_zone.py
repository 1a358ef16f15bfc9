"""Results must not depend on the session time zone: every trip time is a
zoneless timestamp, and a zone with a daylight-saving gap must not move it."""

import pytest
from helpers import assert_matches_sql, data_dir

from farebox.plans import analytics_jobs as A
from farebox.plans import quality_jobs as Q
from farebox.plans import report_jobs as R
from farebox.plans import trip_jobs as T

CASES = {
    "assign_trip_ids": (T.assign_trip_ids, T.ASSIGN_TRIP_IDS_SQL),
    "trip_derived_fields": (T.trip_derived_fields, T.TRIP_DERIVED_FIELDS_SQL),
    "borough_report": (R.borough_report, R.BOROUGH_REPORT_SQL),
    "weekday_hour_profile": (A.weekday_hour_profile, A.WEEKDAY_HOUR_PROFILE_SQL),
    "implausible_trips": (Q.implausible_trips, Q.IMPLAUSIBLE_TRIPS_SQL),
}


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_in_a_zone_with_daylight_saving(new_york, name):
    job, sql = CASES[name]
    assert_matches_sql(job(new_york, data_dir("sf0.01")), sql, "sf0.01")
