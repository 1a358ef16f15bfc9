"""Jobs over raw records, staging and the trip model.

Each job reads a landing folder and returns a DataFrame; none writes. The
``*_SQL`` constants beside them state the same results in DuckDB SQL over
the landing tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.services import TRIP_KEY_REPORT_ORDER, service_spec
from farebox.operators import analytics, model, reports, staging
from farebox.plans.fact_sql import (
    FILE_MONTH_SQL,
    FILE_YEAR_SQL,
    SERVICE_SQL,
    TRIP_FACT_CTES,
    TRIP_ID_SQL,
    in_window_sql,
)
from farebox.plans.layout import Landing
from farebox.sources import raw as rawsrc
from farebox.sources.lookups import dim_zone as make_dim_zone

KEY = list(TRIP_KEY_REPORT_ORDER)
KEY_SQL = ", ".join(TRIP_KEY_REPORT_ORDER)


def scan_raw_month(spark: SparkSession, source_dir: str, service: str = "yellow",
                   year: int = 2024, month: int = 2) -> DataFrame:
    """One service's monthly file as delivered."""
    return rawsrc.scan_raw_month(spark, Landing(spark, source_dir).raw_path(service),
                                 service, year, month)


SCAN_RAW_MONTH_SQL = "SELECT * FROM yellow_trips WHERE source_file LIKE '%yellow_tripdata_2024-02.parquet'"


def resolve_time_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw row's file with its resolved pickup and drop-off times, both services."""
    land = Landing(spark, source_dir)
    parts = [rawsrc.resolve_time_columns(land.raw(s))
             .select(rawsrc.SOURCE_FILE, "pickup_datetime", "dropoff_datetime")
             for s in ("yellow", "green")]
    return parts[0].unionByName(parts[1])


RESOLVE_TIME_COLUMNS_SQL = """
SELECT source_file, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
FROM yellow_trips
UNION ALL
SELECT source_file, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
"""


def filter_month_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw yellow rows whose pickup lies in their own file's month, columns unchanged."""
    raw = Landing(spark, source_dir).raw("yellow")
    return raw.where(rawsrc.in_file_window("tpep_pickup_datetime"))


FILTER_MONTH_WINDOW_SQL = f"SELECT * FROM yellow_trips WHERE {in_window_sql('tpep_pickup_datetime')}"


def rename_canonical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw yellow rows with canonical column names, nothing filtered."""
    return rawsrc.canonicalize(Landing(spark, source_dir).raw("yellow"))


RENAME_CANONICAL_SQL = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       payment_type, fare_amount, extra AS surcharge_amount, mta_tax,
       tip_amount AS creditcard_tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee, source_file
FROM yellow_trips
"""


def tag_service_and_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Green raw rows tagged with service and the period of their file's run."""
    tagged = rawsrc.tag_service_and_period(Landing(spark, source_dir).raw("green"))
    return tagged.select(rawsrc.SOURCE_FILE, "taxi_type", "year", "month")


TAG_SERVICE_AND_PERIOD_SQL = f"""
SELECT source_file, {SERVICE_SQL} AS taxi_type, {FILE_YEAR_SQL} AS year, {FILE_MONTH_SQL} AS month
FROM green_trips
"""


def drop_unknown_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow silver rows of every month whose vendor is known."""
    return staging.drop_unknown_vendor(Landing(spark, source_dir).silver("yellow"))


DROP_UNKNOWN_VENDOR_SQL = TRIP_FACT_CTES + "SELECT * FROM yellow_silver WHERE vendor_id IS NOT NULL"


def _silver_month(land: Landing, service: str, year: int, month: int) -> DataFrame:
    """Silver rows of one month's file; its name and literal time bounds reach the scan."""
    raw = rawsrc.scan_raw_month(land.spark, land.raw_path(service), service, year, month)
    return rawsrc.silver_rows(raw, service_spec(service), year, month)


def stage_yellow(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 2) -> DataFrame:
    """Staged yellow rows of one month."""
    land = Landing(spark, source_dir)
    return staging.stage_service(_silver_month(land, "yellow", year, month), service_spec("yellow"))


STAGE_YELLOW_SQL = TRIP_FACT_CTES + "SELECT * FROM yellow_staged WHERE pickup_month = DATE '2024-02-01'"


def stage_green(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 2) -> DataFrame:
    """Staged green rows of one month."""
    land = Landing(spark, source_dir)
    return staging.stage_service(_silver_month(land, "green", year, month), service_spec("green"))


STAGE_GREEN_SQL = TRIP_FACT_CTES + "SELECT * FROM green_staged WHERE pickup_month = DATE '2024-02-01'"


def align_service_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both services' staged rows on the 22 shared columns, defaults filled."""
    return Landing(spark, source_dir).union_rows()


ALIGN_SERVICE_SCHEMAS_SQL = TRIP_FACT_CTES + "SELECT * FROM union_rows"


def union_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned green and yellow rows stacked, duplicates kept."""
    return Landing(spark, source_dir).union_rows()


UNION_SERVICES_SQL = ALIGN_SERVICE_SCHEMAS_SQL


def enrich_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union rows with missing payment codes defaulted and every code labelled."""
    land = Landing(spark, source_dir)
    return model.enrich_payment(land.union_rows(), land.payments())


ENRICH_PAYMENT_SQL = TRIP_FACT_CTES + "SELECT * FROM labelled"


def dedup_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """One union row per trip key, payment defaulted, description omitted."""
    land = Landing(spark, source_dir)
    labelled = model.enrich_payment(land.union_rows(), land.payments())
    return model.dedup_trips(labelled).drop("payment_type_description")


DEDUP_TRIPS_SQL = TRIP_FACT_CTES + "SELECT * EXCLUDE (payment_type_description) FROM deduped"


def assign_trip_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct trip key of the union with its surrogate id."""
    return model.assign_trip_ids(Landing(spark, source_dir).union_rows())


ASSIGN_TRIP_IDS_SQL = TRIP_FACT_CTES + f"""
SELECT DISTINCT {KEY_SQL}, {TRIP_ID_SQL} AS trip_id FROM union_rows
"""


def unified_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed, payment-labelled, deduplicated trips of both services."""
    return Landing(spark, source_dir).unified()


UNIFIED_TRIPS_SQL = TRIP_FACT_CTES + "SELECT * FROM unified"


def enrich_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    land = Landing(spark, source_dir)
    out = model.enrich_pickup_zone(land.unified(), land.dim_zone())
    return out.select(*KEY, "pickup_borough", "pickup_zone")


ENRICH_PICKUP_ZONE_SQL = TRIP_FACT_CTES + f"SELECT {KEY_SQL}, pickup_borough, pickup_zone FROM fact"


def enrich_dropoff_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    land = Landing(spark, source_dir)
    out = model.enrich_dropoff_zone(land.unified(), land.dim_zone())
    return out.select(*KEY, "dropoff_location_id", "dropoff_borough", "dropoff_zone")


ENRICH_DROPOFF_ZONE_SQL = TRIP_FACT_CTES + (
    f"SELECT {KEY_SQL}, dropoff_location_id, dropoff_borough, dropoff_zone FROM fact")


def filter_target_month(spark: SparkSession, source_dir: str, month: int = 1) -> DataFrame:
    """Unified trips whose pickup month number is ``month``, any year."""
    out = model.filter_target_month(Landing(spark, source_dir).unified(), month)
    return out.select(*KEY, "pickup_month")


FILTER_TARGET_MONTH_SQL = TRIP_FACT_CTES + (
    f"SELECT {KEY_SQL}, pickup_month FROM unified WHERE month(pickup_datetime) = 1")


def load_zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landing(spark, source_dir).zones()


LOAD_ZONE_LOOKUP_SQL = "SELECT locationid, borough, zone, service_zone FROM taxi_zones"


def load_payment_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landing(spark, source_dir).payments()


LOAD_PAYMENT_LOOKUP_SQL = "SELECT payment_type, description FROM payment_types"


def dim_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return make_dim_zone(Landing(spark, source_dir).zones())


DIM_ZONE_SQL = "SELECT locationid AS location_id, borough, zone, service_zone FROM taxi_zones"


def trip_derived_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.trip_derived_fields(Landing(spark, source_dir).fact())


TRIP_DERIVED_FIELDS_SQL = TRIP_FACT_CTES + f"""
SELECT {KEY_SQL}, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       CAST(month(pickup_datetime) AS INTEGER) AS month_number,
       date_sub('minute', pickup_datetime, dropoff_datetime) AS duration_whole_minutes,
       date_sub('second', pickup_datetime, dropoff_datetime) / 60.0 AS duration_minutes,
       CASE WHEN airport_fee > 0 AND NOT isnan(airport_fee) THEN 'Airport' ELSE 'City' END AS trip_category
FROM fact
"""


def exclude_disputed_voided(spark: SparkSession, source_dir: str) -> DataFrame:
    out = reports.exclude_disputed_voided(Landing(spark, source_dir).fact())
    return out.select(*KEY, "payment_type")


EXCLUDE_DISPUTED_VOIDED_SQL = TRIP_FACT_CTES + (
    f"SELECT {KEY_SQL}, payment_type FROM fact WHERE payment_type NOT IN (4, 6)")


def filter_airport_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    out = reports.filter_airport_trips(Landing(spark, source_dir).fact())
    return out.select(*KEY, "airport_fee")


FILTER_AIRPORT_TRIPS_SQL = TRIP_FACT_CTES + (
    f"SELECT {KEY_SQL}, airport_fee FROM fact WHERE airport_fee > 0 AND NOT isnan(airport_fee)")


def filter_high_water_mark(spark: SparkSession, source_dir: str,
                           report_through: str = "2024-06-01") -> DataFrame:
    """Fact rows from the latest month of a borough report built through ``report_through``."""
    fact = Landing(spark, source_dir).fact()
    report = reports.borough_report(
        fact.where(F.col("pickup_month") <= F.lit(report_through).cast("date")))
    return reports.filter_high_water_mark(fact, report).select(*KEY, "pickup_month")


FILTER_HIGH_WATER_MARK_SQL = TRIP_FACT_CTES + f"""
SELECT {KEY_SQL}, pickup_month FROM fact
WHERE pickup_month >= (SELECT max(pickup_month) FROM fact
                       WHERE pickup_month <= DATE '2024-06-01' AND payment_type NOT IN (4, 6))
"""

