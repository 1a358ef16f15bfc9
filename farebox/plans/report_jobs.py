"""Report jobs: each reads a landing folder and returns a report DataFrame.

The fact rows come from ``Landing.fact``, the same plan a stored build
writes, so Catalyst prunes every column a report does not read back to the
raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import reports
from farebox.plans.fact_sql import TRIP_FACT_CTES
from farebox.plans.layout import Landing


def monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_summary(Landing(spark, source_dir).fact())


def borough_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.borough_report(Landing(spark, source_dir).fact())


def airport_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airport_report(Landing(spark, source_dir).fact())


# Expected-result SQL (DuckDB) for the three reports, over the fact CTEs.
MONTHLY_SUMMARY_SQL = TRIP_FACT_CTES + """
SELECT pickup_month AS report_month, taxi_type,
       sum(total_amount) AS total_monthly_revenue, sum(fare_amount) AS net_fare,
       sum(tolls_amount) AS total_tolls_amount, sum(mta_tax) AS total_mta_tax,
       sum(airport_fee) AS total_airport_fee, count(*) AS total_trips,
       avg(date_sub('second', pickup_datetime, dropoff_datetime) / 60.0) AS avg_trip_duration_minutes,
       avg(trip_distance) AS avg_trip_distance,
       sum(total_amount) / count(*) AS avg_revenue_per_trip
FROM fact WHERE payment_type NOT IN (4, 6)
GROUP BY 1, 2
"""

AIRPORT_FEE_POSITIVE_SQL = "(airport_fee > 0 AND NOT isnan(airport_fee))"

BOROUGH_REPORT_SQL = TRIP_FACT_CTES + f"""
SELECT pickup_month AS report_month, pickup_borough,
       CASE WHEN {AIRPORT_FEE_POSITIVE_SQL} THEN 'Airport' ELSE 'City' END AS trip_category,
       count(*) AS pickup_count, avg(fare_amount) AS avg_fare_per_trip,
       avg(total_amount) AS avg_total_per_trip, avg(trip_distance) AS avg_distance,
       avg(date_sub('minute', pickup_datetime, dropoff_datetime)) AS avg_duration_min,
       avg(CASE WHEN payment_type = 1 THEN creditcard_tip_amount END) AS avg_credit_tip,
       sum(CASE WHEN payment_type = 1 THEN creditcard_tip_amount END)
         / NULLIF(sum(CASE WHEN payment_type = 1 THEN fare_amount END), 0) AS tip_rate,
       sum(CASE WHEN {AIRPORT_FEE_POSITIVE_SQL} THEN total_amount ELSE 0 END) AS total_airport_revenue,
       count(CASE WHEN {AIRPORT_FEE_POSITIVE_SQL} THEN 1 END) AS airport_pickup_count
FROM fact WHERE payment_type NOT IN (4, 6)
GROUP BY 1, 2, 3
"""

AIRPORT_REPORT_SQL = TRIP_FACT_CTES + f"""
SELECT pickup_month, dropoff_zone, sum(total_amount) AS airport_total_amount,
       sum(fare_amount) AS airport_net_fare, count(*) AS airport_trips,
       avg(creditcard_tip_amount) AS avg_tips, avg(trip_distance) AS avg_distance
FROM fact WHERE {AIRPORT_FEE_POSITIVE_SQL}
GROUP BY 1, 2
"""
