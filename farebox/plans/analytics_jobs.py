"""Analytical jobs over the trip fact and the monthly reports.

Each job reads a landing folder and returns a DataFrame built on the fact
plan (``Landing.fact``). ``*_SQL`` constants state the results in DuckDB SQL
for tests; approximate jobs have none, as SQL cannot state an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import analytics, reports
from farebox.plans.fact_sql import TRIP_FACT_CTES
from farebox.plans.layout import Landing


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landing(spark, source_dir).fact()


def daily_trips_by_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_trips_by_service(_fact(spark, source_dir))


DAILY_TRIPS_BY_SERVICE_SQL = TRIP_FACT_CTES + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type, count(*) AS trips,
       sum(total_amount) AS revenue
FROM fact GROUP BY 1, 2
"""


def hourly_demand_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.hourly_demand_by_zone(_fact(spark, source_dir))


HOURLY_DEMAND_BY_ZONE_SQL = TRIP_FACT_CTES + """
SELECT pickup_month, pickup_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS trips
FROM fact GROUP BY 1, 2, 3
"""


def weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.weekday_hour_profile(_fact(spark, source_dir))


WEEKDAY_HOUR_PROFILE_SQL = TRIP_FACT_CTES + """
SELECT taxi_type, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       avg(date_sub('second', pickup_datetime, dropoff_datetime) / 60.0) AS avg_duration_minutes
FROM fact GROUP BY 1, 2, 3
"""


def borough_od_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.borough_od_matrix(_fact(spark, source_dir))


BOROUGH_OD_MATRIX_SQL = TRIP_FACT_CTES + """
SELECT pickup_month, pickup_borough, dropoff_borough, count(*) AS trips,
       sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance
FROM fact GROUP BY 1, 2, 3
"""


def top_routes_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_routes_by_month(_fact(spark, source_dir), 10)


TOP_ROUTES_BY_MONTH_SQL = TRIP_FACT_CTES + """,
routes AS (SELECT pickup_month, pickup_location_id, dropoff_location_id, count(*) AS trips
           FROM fact GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(row_number() OVER (
             PARTITION BY pickup_month
             ORDER BY trips DESC, pickup_location_id ASC NULLS FIRST,
                      dropoff_location_id ASC NULLS FIRST) AS INTEGER) AS "rank"
           FROM routes)
SELECT pickup_month, "rank", pickup_location_id, dropoff_location_id, trips
FROM ranked WHERE "rank" <= 10
"""


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payment_mix_by_month(_fact(spark, source_dir))


PAYMENT_MIX_BY_MONTH_SQL = TRIP_FACT_CTES + """
SELECT pickup_month, taxi_type, payment_type, payment_type_description, count(*) AS trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY pickup_month, taxi_type) AS share,
       sum(total_amount) AS revenue
FROM fact GROUP BY 1, 2, 3, 4
"""


def vendor_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.vendor_monthly_summary(_fact(spark, source_dir))


VENDOR_MONTHLY_SUMMARY_SQL = TRIP_FACT_CTES + """
SELECT pickup_month, taxi_type, vendor_id, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_distance,
       CAST(count(CASE WHEN store_and_fwd_flag = 'Y' THEN 1 END) AS DOUBLE)
         / NULLIF(count(store_and_fwd_flag), 0) AS store_and_fwd_share
FROM fact GROUP BY 1, 2, 3
"""


def approx_distinct_routes_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_routes_by_month(_fact(spark, source_dir))


# Exact counterpart of approx_distinct_routes_by_month, for tolerance tests.
EXACT_DISTINCT_ROUTES_SQL = TRIP_FACT_CTES + """
SELECT pickup_month, taxi_type, count(*) AS trips,
       count(DISTINCT (pickup_location_id, dropoff_location_id)) AS distinct_routes
FROM fact GROUP BY 1, 2
"""


def approx_duration_quantiles_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_duration_quantiles_by_borough(_fact(spark, source_dir))


def approx_top_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_top_pickup_zones(_fact(spark, source_dir), 0.05)


# Exact zone counts with the month's share, for tolerance tests of approx_top_pickup_zones.
ZONE_MONTH_SHARES_SQL = TRIP_FACT_CTES + """
SELECT pickup_month, pickup_location_id, count(*) AS trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY pickup_month) AS share
FROM fact GROUP BY 1, 2
"""


def duration_percentiles_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.duration_percentiles_by_borough(_fact(spark, source_dir))


DURATION_PERCENTILES_BY_BOROUGH_SQL = TRIP_FACT_CTES + """
SELECT pickup_month, pickup_borough, count(*) AS trips,
       quantile_cont(date_sub('second', pickup_datetime, dropoff_datetime) / 60.0, 0.5) AS p50_minutes,
       quantile_cont(date_sub('second', pickup_datetime, dropoff_datetime) / 60.0, 0.9) AS p90_minutes
FROM fact WHERE dropoff_datetime IS NOT NULL GROUP BY 1, 2
"""


def fare_per_mile_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.fare_per_mile_by_borough(_fact(spark, source_dir))


FARE_PER_MILE_BY_BOROUGH_SQL = TRIP_FACT_CTES + """
SELECT pickup_month, pickup_borough, count(*) AS trips,
       sum(fare_amount) / NULLIF(sum(trip_distance), 0) AS fare_per_mile
FROM fact WHERE trip_distance > 0 AND fare_amount IS NOT NULL GROUP BY 1, 2
"""


def rolling_7day_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rolling_7day_trips(_fact(spark, source_dir))


ROLLING_7DAY_TRIPS_SQL = TRIP_FACT_CTES + """,
daily AS (SELECT taxi_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
          FROM fact GROUP BY 1, 2)
SELECT taxi_type, pickup_date, trips,
       CAST(sum(trips) OVER (PARTITION BY taxi_type ORDER BY pickup_date
                             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM daily
"""


def _summary_and_borough(spark: SparkSession, source_dir: str):
    fact = _fact(spark, source_dir)
    return reports.monthly_summary(fact), reports.borough_report(fact)


def reconcile_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    summary, borough = _summary_and_borough(spark, source_dir)
    return analytics.reconcile_reports(summary, borough)


# Monthly summary rows restated for the derived-report SQL below.
_SUMMARY_CTE = """,
summary AS (SELECT pickup_month AS report_month, taxi_type, count(*) AS total_trips,
                   sum(total_amount) AS total_monthly_revenue
            FROM fact WHERE payment_type NOT IN (4, 6) GROUP BY 1, 2)
"""

RECONCILE_REPORTS_SQL = TRIP_FACT_CTES + _SUMMARY_CTE + """,
borough AS (SELECT pickup_month AS report_month, pickup_borough,
                   airport_fee > 0 AND NOT isnan(airport_fee) AS cat, count(*) AS pickup_count
            FROM fact WHERE payment_type NOT IN (4, 6) GROUP BY 1, 2, 3),
s AS (SELECT report_month, sum(total_trips) AS n FROM summary GROUP BY 1),
b AS (SELECT report_month, sum(pickup_count) AS n FROM borough GROUP BY 1)
SELECT coalesce(s.report_month, b.report_month) AS report_month,
       CAST(coalesce(s.n, 0) AS BIGINT) AS summary_trips,
       CAST(coalesce(b.n, 0) AS BIGINT) AS borough_trips,
       coalesce(s.n, 0) = coalesce(b.n, 0) AS matches
FROM s FULL JOIN b ON s.report_month = b.report_month
"""


def service_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    summary, _ = _summary_and_borough(spark, source_dir)
    return analytics.service_share_by_month(summary)


SERVICE_SHARE_BY_MONTH_SQL = TRIP_FACT_CTES + _SUMMARY_CTE + """,
by_service AS (SELECT report_month,
                 coalesce(sum(total_trips) FILTER (WHERE taxi_type = 'yellow'), 0) AS y,
                 coalesce(sum(total_trips) FILTER (WHERE taxi_type = 'green'), 0) AS g,
                 coalesce(sum(total_monthly_revenue) FILTER (WHERE taxi_type = 'yellow'), 0) AS yr,
                 coalesce(sum(total_monthly_revenue) FILTER (WHERE taxi_type = 'green'), 0) AS gr
          FROM summary GROUP BY 1)
SELECT report_month, CAST(y AS BIGINT) AS yellow_count, CAST(g AS BIGINT) AS green_count,
       CAST(g AS DOUBLE) / NULLIF(y + g, 0) AS green_trip_share,
       gr / NULLIF(yr + gr, 0) AS green_revenue_share
FROM by_service
"""


def revenue_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    summary, _ = _summary_and_borough(spark, source_dir)
    return analytics.revenue_month_over_month(summary)


REVENUE_MONTH_OVER_MONTH_SQL = TRIP_FACT_CTES + _SUMMARY_CTE + """
SELECT c.taxi_type, c.report_month, c.total_monthly_revenue AS revenue,
       p.total_monthly_revenue AS prev_revenue,
       (c.total_monthly_revenue - p.total_monthly_revenue)
         / NULLIF(p.total_monthly_revenue, 0) AS change_ratio
FROM summary c LEFT JOIN summary p
  ON c.taxi_type = p.taxi_type
 AND p.report_month = CAST(c.report_month - INTERVAL 1 MONTH AS DATE)
"""


def revenue_year_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    summary, _ = _summary_and_borough(spark, source_dir)
    return analytics.revenue_year_to_date(summary)


REVENUE_YEAR_TO_DATE_SQL = TRIP_FACT_CTES + _SUMMARY_CTE + """
SELECT taxi_type, report_month,
       sum(total_monthly_revenue) OVER w AS ytd_revenue,
       CAST(sum(total_trips) OVER w AS BIGINT) AS ytd_trips
FROM summary
WINDOW w AS (PARTITION BY taxi_type, year(report_month) ORDER BY report_month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def card_tip_rate_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.card_tip_rate_by_hour(_fact(spark, source_dir))


CARD_TIP_RATE_BY_HOUR_SQL = TRIP_FACT_CTES + """
SELECT taxi_type, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       count(*) FILTER (WHERE creditcard_tip_amount > 0) AS tipped_trips,
       sum(creditcard_tip_amount) / NULLIF(sum(fare_amount), 0) AS tip_rate,
       avg(creditcard_tip_amount) AS avg_tip
FROM fact WHERE payment_type = 1 GROUP BY 1, 2
"""
