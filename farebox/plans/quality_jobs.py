"""Data-quality jobs over raw records, union rows and the trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import quality
from farebox.plans.fact_sql import (
    FILE_MONTH_SQL,
    FILE_YEAR_SQL,
    TRIP_FACT_CTES,
    in_window_sql,
)
from farebox.plans.layout import Landing


def data_quality_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every raw file of both services."""
    land = Landing(spark, source_dir)
    zones = land.zones()
    return (quality.data_quality_by_file(land.raw("yellow"), zones)
            .unionByName(quality.data_quality_by_file(land.raw("green"), zones)))


def _profile_sql(table: str, prefix: str) -> str:
    inside = f"coalesce({in_window_sql(prefix + '_pickup_datetime')}, false)"
    unmatched = ("((PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT locationid FROM taxi_zones))"
                 " OR (DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT locationid FROM taxi_zones)))")
    return f"""
SELECT source_file, count(*) AS raw_rows,
       count(*) FILTER (WHERE {inside}) AS in_window_rows,
       count(*) FILTER (WHERE NOT {inside}) AS outside_window_rows,
       count(*) FILTER (WHERE {inside} AND VendorID IS NULL) AS null_vendor_rows,
       count(*) - any_value(d.distinct_rows) AS exact_repeat_rows,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total_rows,
       count(*) FILTER (WHERE {prefix}_dropoff_datetime < {prefix}_pickup_datetime) AS dropoff_before_pickup_rows,
       count(*) FILTER (WHERE {prefix}_dropoff_datetime IS NULL) AS null_dropoff_rows,
       count(*) FILTER (WHERE coalesce({unmatched}, false)) AS unmatched_zone_rows
FROM {table} r
JOIN (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) d
  USING (source_file)
GROUP BY source_file
"""


DATA_QUALITY_BY_FILE_SQL = (_profile_sql("yellow_trips", "tpep") + " UNION ALL "
                            + _profile_sql("green_trips", "lpep"))


def stray_rows_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    land = Landing(spark, source_dir)
    return (quality.stray_rows_by_file(land.raw("yellow"))
            .unionByName(quality.stray_rows_by_file(land.raw("green"))))


def _stray_sql(table: str, prefix: str) -> str:
    ts = f"{prefix}_pickup_datetime"
    return f"""
SELECT source_file, CAST(date_trunc('month', {ts}) AS DATE) AS pickup_month, count(*) AS n
FROM {table} WHERE NOT coalesce({in_window_sql(ts)}, false) GROUP BY 1, 2
"""


STRAY_ROWS_BY_FILE_SQL = f"""
WITH s AS ({_stray_sql('yellow_trips', 'tpep')} UNION ALL {_stray_sql('green_trips', 'lpep')})
SELECT source_file, pickup_month, n AS rows,
       pickup_month < make_date({FILE_YEAR_SQL}, {FILE_MONTH_SQL}, 1) AS late
FROM s
"""


def duplicate_trip_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_trip_groups(Landing(spark, source_dir).union_rows())


DUPLICATE_TRIP_GROUPS_SQL = TRIP_FACT_CTES + """,
versions AS (SELECT *, count(*) AS mult FROM union_rows GROUP BY ALL)
SELECT taxi_type, vendor_id, pickup_datetime, pickup_location_id, CAST(sum(mult) AS BIGINT) AS rows,
       count(*) AS distinct_rows, min(dropoff_datetime) AS earliest_dropoff,
       bool_or(dropoff_datetime IS NULL) AS has_null_dropoff
FROM versions GROUP BY 1, 2, 3, 4 HAVING sum(mult) >= 2
"""


def unmatched_location_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    land = Landing(spark, source_dir)
    return quality.unmatched_location_ids(land.fact(), land.zones())


UNMATCHED_LOCATION_IDS_SQL = TRIP_FACT_CTES + """,
p AS (SELECT pickup_location_id AS id, count(*) AS n FROM fact GROUP BY 1),
d AS (SELECT dropoff_location_id AS id, count(*) AS n FROM fact GROUP BY 1)
SELECT coalesce(p.id, d.id) AS location_id, coalesce(p.n, 0) AS pickup_trips,
       coalesce(d.n, 0) AS dropoff_trips
FROM p FULL JOIN d ON p.id = d.id
WHERE coalesce(p.id, d.id) IS NOT NULL
  AND coalesce(p.id, d.id) NOT IN (SELECT locationid FROM taxi_zones)
"""


def implausible_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.implausible_trips(Landing(spark, source_dir).fact(), 24.0, 100.0)


IMPLAUSIBLE_TRIPS_SQL = TRIP_FACT_CTES + """,
timed AS (SELECT *, date_sub('microsecond', pickup_datetime, dropoff_datetime) AS us FROM fact),
flagged AS (
  SELECT taxi_type, vendor_id, pickup_datetime, pickup_location_id,
         list_filter([
           CASE WHEN dropoff_datetime < pickup_datetime THEN 'negative_duration' END,
           CASE WHEN total_amount < 0 THEN 'negative_total' END,
           CASE WHEN dropoff_datetime IS NULL THEN 'no_dropoff' END,
           CASE WHEN us / 3600000000.0 > 24 THEN 'over_max_hours' END,
           CASE WHEN us > 0 AND trip_distance / (us / 3600000000.0) > 100 THEN 'over_max_speed' END,
           CASE WHEN trip_distance = 0 AND us > 60000000 THEN 'zero_distance' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM timed)
SELECT * FROM flagged WHERE len(reasons) > 0
"""


def row_flow_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows kept by each step, per service and file month."""
    land = Landing(spark, source_dir)
    return quality.row_flow_by_month({s: land.raw(s) for s in ("yellow", "green")}, land.fact())


def _flow_sql(table: str, prefix: str, service: str) -> str:
    inside = f"coalesce({in_window_sql(prefix + '_pickup_datetime')}, false)"
    return f"""
SELECT '{service}' AS taxi_type, {FILE_YEAR_SQL} AS year, {FILE_MONTH_SQL} AS month,
       count(*) AS raw_rows, count(*) FILTER (WHERE {inside}) AS in_window_rows,
       count(*) FILTER (WHERE {inside} AND VendorID IS NOT NULL) AS staged_rows
FROM {table} GROUP BY 1, 2, 3
"""


ROW_FLOW_BY_MONTH_SQL = TRIP_FACT_CTES + f""",
delivered AS ({_flow_sql('yellow_trips', 'tpep', 'yellow')} UNION ALL {_flow_sql('green_trips', 'lpep', 'green')}),
kept AS (SELECT taxi_type, CAST(year(pickup_month) AS INTEGER) AS year,
                CAST(month(pickup_month) AS INTEGER) AS month, count(*) AS fact_rows
         FROM fact GROUP BY 1, 2, 3)
SELECT coalesce(d.taxi_type, k.taxi_type) AS taxi_type, coalesce(d.year, k.year) AS year,
       coalesce(d.month, k.month) AS month, coalesce(raw_rows, 0) AS raw_rows,
       coalesce(in_window_rows, 0) AS in_window_rows, coalesce(staged_rows, 0) AS staged_rows,
       coalesce(fact_rows, 0) AS fact_rows, coalesce(staged_rows, 0) - coalesce(fact_rows, 0) AS repeats_removed
FROM delivered d FULL JOIN kept k ON d.taxi_type = k.taxi_type AND d.year = k.year AND d.month = k.month
"""
