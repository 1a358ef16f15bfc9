"""Every read-only job against the expected-result SQL stated beside it."""

import pytest
from helpers import assert_matches_sql, data_dir

from farebox.plans import analytics_jobs as A
from farebox.plans import fleet_jobs as L
from farebox.plans import quality_jobs as Q
from farebox.plans import report_jobs as R
from farebox.plans import trip_jobs as T

PAIRS = {
    "scan_raw_month": (T.scan_raw_month, T.SCAN_RAW_MONTH_SQL),
    "resolve_time_columns": (T.resolve_time_columns, T.RESOLVE_TIME_COLUMNS_SQL),
    "filter_month_window": (T.filter_month_window, T.FILTER_MONTH_WINDOW_SQL),
    "rename_canonical": (T.rename_canonical, T.RENAME_CANONICAL_SQL),
    "tag_service_and_period": (T.tag_service_and_period, T.TAG_SERVICE_AND_PERIOD_SQL),
    "drop_unknown_vendor": (T.drop_unknown_vendor, T.DROP_UNKNOWN_VENDOR_SQL),
    "stage_yellow": (T.stage_yellow, T.STAGE_YELLOW_SQL),
    "stage_green": (T.stage_green, T.STAGE_GREEN_SQL),
    "align_service_schemas": (T.align_service_schemas, T.ALIGN_SERVICE_SCHEMAS_SQL),
    "union_services": (T.union_services, T.UNION_SERVICES_SQL),
    "enrich_payment": (T.enrich_payment, T.ENRICH_PAYMENT_SQL),
    "dedup_trips": (T.dedup_trips, T.DEDUP_TRIPS_SQL),
    "assign_trip_ids": (T.assign_trip_ids, T.ASSIGN_TRIP_IDS_SQL),
    "unified_trips": (T.unified_trips, T.UNIFIED_TRIPS_SQL),
    "enrich_pickup_zone": (T.enrich_pickup_zone, T.ENRICH_PICKUP_ZONE_SQL),
    "enrich_dropoff_zone": (T.enrich_dropoff_zone, T.ENRICH_DROPOFF_ZONE_SQL),
    "filter_target_month": (T.filter_target_month, T.FILTER_TARGET_MONTH_SQL),
    "load_zone_lookup": (T.load_zone_lookup, T.LOAD_ZONE_LOOKUP_SQL),
    "load_payment_lookup": (T.load_payment_lookup, T.LOAD_PAYMENT_LOOKUP_SQL),
    "dim_zone": (T.dim_zone, T.DIM_ZONE_SQL),
    "trip_derived_fields": (T.trip_derived_fields, T.TRIP_DERIVED_FIELDS_SQL),
    "exclude_disputed_voided": (T.exclude_disputed_voided, T.EXCLUDE_DISPUTED_VOIDED_SQL),
    "filter_airport_trips": (T.filter_airport_trips, T.FILTER_AIRPORT_TRIPS_SQL),
    "filter_high_water_mark": (T.filter_high_water_mark, T.FILTER_HIGH_WATER_MARK_SQL),
    "monthly_summary": (R.monthly_summary, R.MONTHLY_SUMMARY_SQL),
    "borough_report": (R.borough_report, R.BOROUGH_REPORT_SQL),
    "airport_report": (R.airport_report, R.AIRPORT_REPORT_SQL),
    "daily_trips_by_service": (A.daily_trips_by_service, A.DAILY_TRIPS_BY_SERVICE_SQL),
    "hourly_demand_by_zone": (A.hourly_demand_by_zone, A.HOURLY_DEMAND_BY_ZONE_SQL),
    "weekday_hour_profile": (A.weekday_hour_profile, A.WEEKDAY_HOUR_PROFILE_SQL),
    "borough_od_matrix": (A.borough_od_matrix, A.BOROUGH_OD_MATRIX_SQL),
    "top_routes_by_month": (A.top_routes_by_month, A.TOP_ROUTES_BY_MONTH_SQL),
    "payment_mix_by_month": (A.payment_mix_by_month, A.PAYMENT_MIX_BY_MONTH_SQL),
    "vendor_monthly_summary": (A.vendor_monthly_summary, A.VENDOR_MONTHLY_SUMMARY_SQL),
    "duration_percentiles_by_borough": (A.duration_percentiles_by_borough,
                                        A.DURATION_PERCENTILES_BY_BOROUGH_SQL),
    "fare_per_mile_by_borough": (A.fare_per_mile_by_borough, A.FARE_PER_MILE_BY_BOROUGH_SQL),
    "rolling_7day_trips": (A.rolling_7day_trips, A.ROLLING_7DAY_TRIPS_SQL),
    "reconcile_reports": (A.reconcile_reports, A.RECONCILE_REPORTS_SQL),
    "service_share_by_month": (A.service_share_by_month, A.SERVICE_SHARE_BY_MONTH_SQL),
    "revenue_month_over_month": (A.revenue_month_over_month, A.REVENUE_MONTH_OVER_MONTH_SQL),
    "revenue_year_to_date": (A.revenue_year_to_date, A.REVENUE_YEAR_TO_DATE_SQL),
    "data_quality_by_file": (Q.data_quality_by_file, Q.DATA_QUALITY_BY_FILE_SQL),
    "stray_rows_by_file": (Q.stray_rows_by_file, Q.STRAY_ROWS_BY_FILE_SQL),
    "duplicate_trip_groups": (Q.duplicate_trip_groups, Q.DUPLICATE_TRIP_GROUPS_SQL),
    "unmatched_location_ids": (Q.unmatched_location_ids, Q.UNMATCHED_LOCATION_IDS_SQL),
    "implausible_trips": (Q.implausible_trips, Q.IMPLAUSIBLE_TRIPS_SQL),
    "row_flow_by_month": (Q.row_flow_by_month, Q.ROW_FLOW_BY_MONTH_SQL),
    "card_tip_rate_by_hour": (A.card_tip_rate_by_hour, A.CARD_TIP_RATE_BY_HOUR_SQL),
    "refund_audit": (L.refund_audit, L.REFUND_AUDIT_SQL),
    "peak_trips_in_progress": (L.peak_trips_in_progress, L.PEAK_TRIPS_IN_PROGRESS_SQL),
    "shareable_trips": (L.shareable_trips, L.SHAREABLE_TRIPS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_expected_sql(spark, name):
    job, sql = PAIRS[name]
    assert_matches_sql(job(spark, data_dir("sf0.01")), sql, "sf0.01")


@pytest.mark.parametrize("name", ["unified_trips", "borough_report", "data_quality_by_file",
                                  "duplicate_trip_groups", "monthly_summary", "row_flow_by_month",
                                  "implausible_trips", "stray_rows_by_file", "refund_audit",
                                  "peak_trips_in_progress", "shareable_trips"])
def test_job_matches_expected_sql_on_odd_rows(spark, name):
    job, sql = PAIRS[name]
    assert_matches_sql(job(spark, data_dir("odd")), sql, "odd")
