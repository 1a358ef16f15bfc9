"""Jobs over single trips: refunds to correct revenue by, taxis out at once, and journeys that sharing would save."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import fleet, sharing
from farebox.plans.fact_sql import TRIP_FACT_CTES
from farebox.plans.layout import Landing


def refund_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunded trips with what was charged, what was paid back and what the fact counts."""
    landing = Landing(spark, source_dir)
    return fleet.refunds(landing.union_rows(), landing.unified())


REFUND_AUDIT_SQL = TRIP_FACT_CTES + """,
paid AS (SELECT DISTINCT * FROM union_rows WHERE total_amount <> 0 AND NOT isnan(total_amount)),
trips AS (
  SELECT taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
         count(*) FILTER (WHERE total_amount > 0) AS charges, count(*) FILTER (WHERE total_amount < 0) AS refunds,
         coalesce(sum(total_amount) FILTER (WHERE total_amount > 0), 0) AS charged_amount,
         -sum(total_amount) FILTER (WHERE total_amount < 0) AS refunded_amount
  FROM paid GROUP BY ALL)
SELECT t.*, f.total_amount AS fact_amount FROM trips t LEFT JOIN fact f
  ON f.taxi_type = t.taxi_type AND f.vendor_id = t.vendor_id AND f.pickup_datetime = t.pickup_datetime
  AND f.pickup_location_id IS NOT DISTINCT FROM t.pickup_location_id
WHERE t.refunds > 0
"""


def peak_trips_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most trips under way at once, and when, for each service and day."""
    return fleet.peak_in_progress(Landing(spark, source_dir).unified())


#: Counts the trips under way at every pickup and every midnight, one by one.
PEAK_TRIPS_IN_PROGRESS_SQL = TRIP_FACT_CTES + """,
trips AS (SELECT taxi_type, pickup_datetime AS a, dropoff_datetime AS b FROM fact
          WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR),
moments AS (SELECT taxi_type, a AS moment FROM trips
            UNION SELECT taxi_type, date_trunc('day', b) FROM trips
            WHERE date_trunc('day', b) > a AND date_trunc('day', b) < b),
counted AS (SELECT m.taxi_type, m.moment, count(*) AS n FROM moments m JOIN trips t
            ON t.taxi_type = m.taxi_type AND t.a <= m.moment AND t.b > m.moment GROUP BY ALL)
SELECT taxi_type, CAST(moment AS DATE) AS day, n AS peak_trips, moment AS peak_at FROM counted
QUALIFY row_number() OVER (PARTITION BY taxi_type, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""


def shareable_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many trips of a route and month could have shared a taxi."""
    return sharing.shareable_trips(Landing(spark, source_dir).unified())


SHAREABLE_TRIPS_SQL = TRIP_FACT_CTES + """,
alone AS (SELECT taxi_type, pickup_month, pickup_location_id, dropoff_location_id, pickup_datetime AS moment FROM fact
          WHERE passenger_count IN (1, 2) AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL),
gaps AS (SELECT *, moment - lag(moment) OVER w > INTERVAL 300 SECOND AS apart FROM alone
         WINDOW w AS (PARTITION BY taxi_type, pickup_month, pickup_location_id, dropoff_location_id ORDER BY moment)),
chained AS (SELECT *, count(*) FILTER (WHERE apart) OVER (
              PARTITION BY taxi_type, pickup_month, pickup_location_id, dropoff_location_id
              ORDER BY moment RANGE UNBOUNDED PRECEDING) AS chain FROM gaps),
chains AS (SELECT taxi_type, pickup_month, pickup_location_id, dropoff_location_id, count(*) AS n FROM chained
           GROUP BY 1, 2, 3, 4, chain)
SELECT taxi_type, pickup_month, pickup_location_id, dropoff_location_id, CAST(sum(n) AS BIGINT) AS trips,
       CAST(sum(n // 2) AS BIGINT) AS shared_pairs
FROM chains GROUP BY 1, 2, 3, 4
"""
