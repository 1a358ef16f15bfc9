"""Jobs that write: ingest, catalog, fact maintenance, reports and backfill.

Each job starts from an empty warehouse in a new folder under the session's
checkpoint root, performs the writes its name describes against the landing
folder's datasets, and returns what it stored, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.expressions import file_month_parts
from farebox.functions.services import FACT_COLUMNS
from farebox.operators import reports
from farebox.plans import history, ingest, refresh
from farebox.plans.fact_sql import (
    FILE_MONTH_SQL,
    FILE_YEAR_SQL,
    SERVICE_SQL,
    TRIP_FACT_CTES,
    YELLOW_SILVER_SQL,
    in_window_sql,
    trip_fact_ctes,
)
from farebox.plans.layout import Landing, Warehouse
from farebox.plans.report_jobs import AIRPORT_REPORT_SQL, BOROUGH_REPORT_SQL, MONTHLY_SUMMARY_SQL
from farebox.plans.trip_jobs import DROP_UNKNOWN_VENDOR_SQL
from farebox.session import path_exists
from farebox.sources import tables
from farebox.sources.raw import SOURCE_FILE

SERVICES_BOTH = ("yellow", "green")
YELLOW_SILVER_COLUMNS = (
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "pickup_location_id", "dropoff_location_id", "payment_type",
    "fare_amount", "surcharge_amount", "mta_tax", "creditcard_tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee", "taxi_type",
    "year", "month")
GREEN_SILVER_COLUMNS = (
    "vendor_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "RatecodeID",
    "pickup_location_id", "dropoff_location_id", "passenger_count", "trip_distance", "fare_amount",
    "surcharge_amount", "mta_tax", "creditcard_tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type", "congestion_surcharge",
    "taxi_type", "year", "month")


def _setup(spark: SparkSession, source_dir: str, label: str):
    return Landing(spark, source_dir), Warehouse.fresh(spark, label)


def _ingest_history(spark, landing: Landing, wh: Warehouse, services=SERVICES_BOTH) -> None:
    for s in services:
        ingest.ingest_all_months(spark, landing.raw_path(s), wh, s)


def _all_silver_months(spark, wh: Warehouse):
    """The (year, month) partitions silver holds for either service, by their folders."""
    return sorted({m for s in SERVICES_BOTH for m in tables.stored_months(spark, wh.silver(s))})


def ingest_yellow_month(spark: SparkSession, source_dir: str, year: int = 2024,
                        month: int = 2) -> DataFrame:
    """Land one yellow month in silver and read back that partition."""
    landing, wh = _setup(spark, source_dir, "ingest-yellow")
    ingest.ingest_month(spark, landing.raw_path("yellow"), wh, "yellow", year, month)
    silver = ingest.read_silver(spark, wh, "yellow")
    return silver.where((F.col("year") == year) & (F.col("month") == month)).select(*YELLOW_SILVER_COLUMNS)


def ingest_green_month(spark: SparkSession, source_dir: str, year: int = 2024,
                       month: int = 2) -> DataFrame:
    """Land one green month in silver and read back that partition."""
    landing, wh = _setup(spark, source_dir, "ingest-green")
    ingest.ingest_month(spark, landing.raw_path("green"), wh, "green", year, month)
    silver = ingest.read_silver(spark, wh, "green")
    return silver.where((F.col("year") == year) & (F.col("month") == month)).select(*GREEN_SILVER_COLUMNS)


INGEST_YELLOW_MONTH_SQL = DROP_UNKNOWN_VENDOR_SQL.replace(
    "WHERE vendor_id IS NOT NULL", "WHERE year = 2024 AND month = 2")
INGEST_GREEN_MONTH_SQL = TRIP_FACT_CTES + "SELECT * FROM green_silver WHERE year = 2024 AND month = 2"


def ingest_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every file month of both services; rows written per service and month."""
    landing, wh = _setup(spark, source_dir, "ingest-history")
    _ingest_history(spark, landing, wh)
    ingest.register_silver(spark, wh, SERVICES_BOTH)
    return ingest.silver_partition_counts(spark, wh, SERVICES_BOTH)


INGEST_HISTORY_SQL = TRIP_FACT_CTES + """
SELECT 'yellow' AS taxi_type, year, month, count(*) AS silver_rows FROM yellow_silver GROUP BY 2, 3
UNION ALL
SELECT 'green', year, month, count(*) FROM green_silver GROUP BY 2, 3
"""


def register_silver_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register both silver folders in the catalog (twice, to show it is
    repeatable) and count rows per table and partition through the catalog."""
    landing, wh = _setup(spark, source_dir, "register")
    _ingest_history(spark, landing, wh)
    ingest.register_silver(spark, wh, SERVICES_BOTH)
    names = ingest.register_silver(spark, wh, SERVICES_BOTH)
    parts = [spark.table(names[s]).groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(f"ext_{s}_taxi").alias("table_name"), "year", "month", "rows")
             for s in SERVICES_BOTH]
    return parts[0].unionByName(parts[1])


REGISTER_SILVER_TABLES_SQL = TRIP_FACT_CTES + """
SELECT 'ext_yellow_taxi' AS table_name, year, month, count(*) AS rows FROM yellow_silver GROUP BY 2, 3
UNION ALL
SELECT 'ext_green_taxi', year, month, count(*) FROM green_silver GROUP BY 2, 3
"""


def scan_month_partition(spark: SparkSession, source_dir: str, year: int = 2024,
                         month: int = 2) -> DataFrame:
    """Read one month of the registered yellow silver table by partition values."""
    landing, wh = _setup(spark, source_dir, "scan-partition")
    _ingest_history(spark, landing, wh, ("yellow",))
    names = ingest.register_silver(spark, wh, ("yellow",))
    return tables.scan_month_partition(spark, names["yellow"], year, month).select(*YELLOW_SILVER_COLUMNS)


SCAN_MONTH_PARTITION_SQL = INGEST_YELLOW_MONTH_SQL


def ingest_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all yellow months, then the newer-layout redelivery over them, and
    read the whole yellow silver folder back."""
    landing, wh = _setup(spark, source_dir, "schema-drift")
    ingest.ingest_all_months(spark, landing.raw_path("yellow"), wh, "yellow")
    ingest.ingest_all_months(spark, landing.resend_path("yellow"), wh, "yellow")
    return ingest.read_silver(spark, wh, "yellow").select(*YELLOW_SILVER_COLUMNS, "cbd_congestion_fee")


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every yellow month with rejected rows quarantined; read the quarantine back."""
    landing, wh = _setup(spark, source_dir, "quarantine")
    ingest.ingest_with_quarantine(spark, landing.raw_path("yellow"), wh, "yellow")
    raw_cols = landing.raw("yellow").columns
    return tables.read_table(spark, wh.quarantine("yellow")).select(*raw_cols, "reason")


def reroute_stray_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every row in its pickup month's partition; own and rerouted rows per partition."""
    landing, wh = _setup(spark, source_dir, "reroute")
    parts = []
    for s in SERVICES_BOTH:
        ingest.ingest_by_pickup_month(spark, landing.raw_path(s), wh, s)
        stored = tables.read_table(spark, wh.rerouted_silver(s))
        parts.append(stored.groupBy("taxi_type", "year", "month").agg(
            F.count(F.when(~F.col("rerouted"), F.lit(1))).alias("own_rows"),
            F.count(F.when(F.col("rerouted"), F.lit(1))).alias("rerouted_rows")))
    return parts[0].unionByName(parts[1])


def build_trip_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every month, build the fact from scratch and read it back."""
    landing, wh = _setup(spark, source_dir, "build-fact")
    _ingest_history(spark, landing, wh)
    ingest.register_silver(spark, wh, SERVICES_BOTH)
    refresh.build_fact(spark, landing, wh)
    return refresh.read_fact(spark, wh)


BUILD_TRIP_FACT_SQL = TRIP_FACT_CTES + "SELECT * FROM fact"


def _fact_without(spark, landing, wh, skip) -> None:
    """Silver for every month; the fact built from all months except ``skip``."""
    _ingest_history(spark, landing, wh)
    months = _all_silver_months(spark, wh)
    refresh.build_fact(spark, landing, wh, months=[m for m in months if m not in skip])
    return months


def update_trip_fact_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact without 2024-02, then upsert 2024-02 (twice: a rerun changes nothing)."""
    landing, wh = _setup(spark, source_dir, "update-fact")
    _fact_without(spark, landing, wh, [(2024, 2)])
    refresh.update_fact_months(spark, landing, wh, [(2024, 2)])
    refresh.update_fact_months(spark, landing, wh, [(2024, 2)])
    return refresh.read_fact(spark, wh)


def monthly_run(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 2) -> DataFrame:
    """The monthly job for one month from empty storage; the fact read back."""
    landing, wh = _setup(spark, source_dir, "monthly-run")
    refresh.monthly_run(spark, landing, wh, year, month, SERVICES_BOTH)
    return refresh.read_fact(spark, wh)


MONTHLY_RUN_SQL = BUILD_TRIP_FACT_SQL + " WHERE pickup_month = DATE '2024-02-01'"


def rerun_month_idempotent(spark: SparkSession, source_dir: str, year: int = 2024,
                           month: int = 2) -> DataFrame:
    """The monthly job run twice for one month; the stored borough report read back."""
    landing, wh = _setup(spark, source_dir, "rerun-month")
    refresh.monthly_run(spark, landing, wh, year, month, SERVICES_BOTH)
    refresh.monthly_run(spark, landing, wh, year, month, SERVICES_BOTH)
    return tables.read_table(spark, wh.borough_report).select(*_BOROUGH_COLUMNS)


_BOROUGH_COLUMNS = ("report_month", "pickup_borough", "trip_category", "pickup_count",
                    "avg_fare_per_trip", "avg_total_per_trip", "avg_distance", "avg_duration_min",
                    "avg_credit_tip", "tip_rate", "total_airport_revenue", "airport_pickup_count")
SUMMARY_COLUMNS = ("report_month", "taxi_type", "total_monthly_revenue", "net_fare",
                    "total_tolls_amount", "total_mta_tax", "total_airport_fee", "total_trips",
                    "avg_trip_duration_minutes", "avg_trip_distance", "avg_revenue_per_trip")


def refresh_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary built without 2024-02, then the month added and refreshed (twice)."""
    landing, wh = _setup(spark, source_dir, "refresh-summary")
    _fact_without(spark, landing, wh, [(2024, 2)])
    refresh.refresh_monthly_summary(spark, wh, 2)
    refresh.update_fact_months(spark, landing, wh, [(2024, 2)])
    refresh.refresh_monthly_summary(spark, wh, 2)
    refresh.refresh_monthly_summary(spark, wh, 2)
    return tables.read_table(spark, wh.monthly_summary).select(*SUMMARY_COLUMNS)


def refresh_borough_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borough report built through 2024-06, later months added and refreshed (twice)."""
    landing, wh = _setup(spark, source_dir, "refresh-borough")
    _ingest_history(spark, landing, wh)
    months = _all_silver_months(spark, wh)
    early = [m for m in months if m <= (2024, 6)]
    later = [m for m in months if m > (2024, 6)]
    refresh.build_fact(spark, landing, wh, months=early)
    refresh.refresh_borough_report(spark, wh)
    refresh.update_fact_months(spark, landing, wh, later)
    refresh.refresh_borough_report(spark, wh)
    refresh.refresh_borough_report(spark, wh)
    return tables.read_table(spark, wh.borough_report).select(*_BOROUGH_COLUMNS)


def _resend_months(spark, landing: Landing, service: str = "yellow"):
    """File months present in a service's redelivery (a handful of values)."""
    y, m = file_month_parts(SOURCE_FILE)
    rows = landing.resend(service).select(y.alias("y"), m.alias("m")).distinct().collect()
    return sorted((r["y"], r["m"]) for r in rows)


def upsert_fact(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Fact built over every month, then the yellow redelivery of one month
    merged (twice: a second merge changes nothing)."""
    landing, wh = _setup(spark, source_dir, "upsert-fact")
    _fact_without(spark, landing, wh, [])
    ingest.ingest_month(spark, landing.resend_path("yellow"), wh, "yellow", year, month)
    refresh.update_fact_months(spark, landing, wh, [(year, month)], ("yellow",))
    refresh.update_fact_months(spark, landing, wh, [(year, month)], ("yellow",))
    return refresh.read_fact(spark, wh).select(*FACT_COLUMNS)


def append_new_columns(spark: SparkSession, source_dir: str, year: int = 2024,
                       month: int = 10) -> DataFrame:
    """Merge a redelivered month carrying a new fee column; older rows read NULL."""
    landing, wh = _setup(spark, source_dir, "append-columns")
    _fact_without(spark, landing, wh, [])
    ingest.ingest_month(spark, landing.resend_path("yellow"), wh, "yellow", year, month)
    refresh.update_fact_months(spark, landing, wh, [(year, month)], ("yellow",),
                               carry=("cbd_congestion_fee",))
    return refresh.read_fact(spark, wh, merge_schema=True).select(*FACT_COLUMNS, "cbd_congestion_fee")


def upsert_report(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Borough report over the full fact, then one month recomputed after the
    redelivery and merged null-safe (twice)."""
    landing, wh = _setup(spark, source_dir, "upsert-report")
    _fact_without(spark, landing, wh, [])
    tables.write_month_partition(reports.borough_report(refresh.read_fact(spark, wh)),
                                 wh.borough_report, ("report_month",))
    ingest.ingest_month(spark, landing.resend_path("yellow"), wh, "yellow", year, month)
    refresh.update_fact_months(spark, landing, wh, [(year, month)], ("yellow",))
    fact = refresh.read_fact(spark, wh)
    batch = reports.borough_report(
        fact.where(F.col("pickup_month") == F.lit(f"{year:04d}-{month:02d}-01").cast("date")))
    for _ in range(2):
        tables.upsert(spark, wh.borough_report, batch, list(reports.BOROUGH_REPORT_KEYS),
                      "report_month", null_safe=True)
    return tables.read_table(spark, wh.borough_report).select(*_BOROUGH_COLUMNS)


def _reported(spark, landing, wh, skip=()) -> None:
    """Silver for every month; fact and reports built from all months except ``skip``."""
    _fact_without(spark, landing, wh, skip)
    fact = refresh.read_fact(spark, wh)
    tables.write_month_partition(reports.monthly_summary(fact), wh.monthly_summary, ("report_month",))
    tables.write_month_partition(reports.borough_report(fact), wh.borough_report, ("report_month",))


def _backfilled(spark, source_dir, label):
    landing, wh = _setup(spark, source_dir, label)
    _reported(spark, landing, wh)
    refresh.backfill(spark, landing, wh, landing.resend_path("yellow"), "yellow",
                     _resend_months(spark, landing))
    return landing, wh


def backfill_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everything built, then yellow reprocessed for the redelivered months; the fact read back."""
    _, wh = _backfilled(spark, source_dir, "backfill")
    return refresh.read_fact(spark, wh).select(*FACT_COLUMNS)


def backfill_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the yellow backfill changed in the fact: updated, inserted and stale trips."""
    _, wh = _backfilled(spark, source_dir, "backfill-log")
    return refresh.read_change_log(spark, wh)


def _corrected(spark, source_dir, label):
    """Everything built, then both services reprocessed for their redelivered months in one backfill."""
    landing, wh = _setup(spark, source_dir, label)
    _reported(spark, landing, wh)
    months = {s: _resend_months(spark, landing, s) for s in SERVICES_BOTH if path_exists(spark, landing.resend_path(s))}
    refresh.backfill_services(spark, landing, wh, {s: (landing.resend_path(s), m) for s, m in months.items()})
    return wh, months


def backfill_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct months of both services in one backfill; the stored monthly summary read back."""
    wh, _ = _corrected(spark, source_dir, "backfill-services")
    return tables.read_table(spark, wh.monthly_summary).select(*SUMMARY_COLUMNS)


def purge_withdrawn_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove trips that the corrected files no longer contain; the fact read back."""
    wh, months = _corrected(spark, source_dir, "purge")
    refresh.purge_withdrawn(spark, wh, months)
    return refresh.read_fact(spark, wh)


def trip_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record the fact of the first delivery, then that of the corrected files
    (twice: recording it again changes nothing); every version of every trip."""
    landing, wh = _setup(spark, source_dir, "history")
    _reported(spark, landing, wh)
    history.record_delivery(spark, wh.history, refresh.read_fact(spark, wh), 1)
    months = {s: _resend_months(spark, landing, s) for s in SERVICES_BOTH if path_exists(spark, landing.resend_path(s))}
    refresh.backfill_services(spark, landing, wh, {s: (landing.resend_path(s), m) for s, m in months.items()})
    refresh.purge_withdrawn(spark, wh, months)
    corrected = sorted({f"{y:04d}-{m:02d}-01" for pairs in months.values() for y, m in pairs})
    for _ in range(2):
        history.record_delivery(spark, wh.history, refresh.read_fact(spark, wh), 2, corrected)
    return tables.read_table(spark, wh.history).select(*history.HISTORY_COLUMNS)


def catch_up_mixed_layouts(spark: SparkSession, source_dir: str, year: int = 2025, month: int = 7) -> DataFrame:
    """Build the warehouse from monthly files of the older and the newer layout
    in one run, then run the monthly job for the latest month; the fact read
    back with the column that only newer files have."""
    landing, wh = _setup(spark, source_dir, "mixed-layouts")
    files = {"yellow": [landing.raw_path("yellow"), landing.path("yellow_recent")], "green": [landing.raw_path("green")]}
    for service, paths in files.items():
        ingest.ingest_all_months(spark, paths, wh, service)
    refresh.build_fact(spark, landing, wh)
    refresh.refresh_monthly_summary(spark, wh, month)
    refresh.refresh_borough_report(spark, wh)
    refresh.monthly_run(spark, landing, wh, year, month, SERVICES_BOTH, raw_paths=files)
    return refresh.read_fact(spark, wh, merge_schema=True).select(*FACT_COLUMNS, "cbd_congestion_fee")


def publish_warehouse(spark: SparkSession, source_dir: str, year: int = 2025, month: int = 1) -> DataFrame:
    """Publish the warehouse before its latest month is there, run the monthly
    job for that month, and list what readers find under each name."""
    landing, wh = _setup(spark, source_dir, "publish")
    _reported(spark, landing, wh, [(year, month)])
    names = refresh.publish(spark, landing, wh)
    refresh.monthly_run(spark, landing, wh, year, month, SERVICES_BOTH)
    kinds = {t.name: "view" if t.tableType == "VIEW" else "table" for t in spark.catalog.listTables(wh.database)
             if not t.isTemporary}
    found = []
    for name in names:
        relation = spark.table(name)
        months = [c for c in ("pickup_month", "report_month") if c in relation.columns] or [F.lit(None)]
        short = name.rsplit(".", 1)[-1]
        found.append(relation.agg(
            F.lit(short).alias("relation_name"), F.lit(kinds[short]).alias("kind"), F.count(F.lit(1)).alias("row_count"),
            F.min(months[0]).cast("date").alias("first_month"), F.max(months[0]).cast("date").alias("last_month")))
    return reduce(DataFrame.unionAll, found)


# Expected-result SQL for the merge jobs: the stored fact's chain plus a second chain
# (prefix r_) over the yellow redelivery, merged on trip_id.
def _merged_fact_sql(resend_filter: str) -> str:
    resend = f"(SELECT * FROM yellow_resend WHERE {resend_filter})"
    return (TRIP_FACT_CTES + trip_fact_ctes(resend, None, "r_", lead=",") + """
SELECT * FROM fact WHERE trip_id NOT IN (SELECT trip_id FROM r_fact)
UNION ALL SELECT * FROM r_fact
""")


_CORRECTED_CTES = (TRIP_FACT_CTES + trip_fact_ctes("yellow_resend", "green_resend", "r_", lead=",") + """,
merged AS (SELECT * FROM fact WHERE trip_id NOT IN (SELECT trip_id FROM r_fact) UNION ALL SELECT * FROM r_fact)
""")
BACKFILL_SERVICES_SQL = _CORRECTED_CTES + MONTHLY_SUMMARY_SQL[len(TRIP_FACT_CTES):].replace("FROM fact", "FROM merged")
# A service's month counts as corrected when its new file has a row inside it.
PURGE_WITHDRAWN_TRIPS_SQL = _CORRECTED_CTES + """,
corrected AS (SELECT DISTINCT taxi_type, make_date(year, month, 1) AS pickup_month FROM r_yellow_silver
              UNION SELECT DISTINCT taxi_type, make_date(year, month, 1) FROM r_green_silver)
SELECT * FROM fact f WHERE NOT EXISTS (
  SELECT 1 FROM corrected c WHERE c.taxi_type = f.taxi_type AND c.pickup_month = f.pickup_month)
UNION ALL SELECT * FROM r_fact
"""
TRIP_HISTORY_SQL = f"""
WITH first AS ({BUILD_TRIP_FACT_SQL}), second AS ({PURGE_WITHDRAWN_TRIPS_SQL})
SELECT *, 1 AS valid_from, CAST(NULL AS INTEGER) AS valid_to FROM (SELECT * FROM first INTERSECT SELECT * FROM second)
UNION ALL SELECT *, 1, 2 FROM (SELECT * FROM first EXCEPT SELECT * FROM second)
UNION ALL SELECT *, 2, NULL FROM (SELECT * FROM second EXCEPT SELECT * FROM first)
"""


def _all_layouts_sql(columns: str) -> str:
    """The fact's stages over older and newer yellow files together, carrying the newer ones' extra column."""
    ctes = trip_fact_ctes("""(
      SELECT *, CAST(NULL AS DOUBLE) AS cbd_congestion_fee FROM yellow_trips
      UNION ALL BY NAME SELECT * FROM yellow_recent)""")
    if not columns:
        return ctes
    fee = ", cbd_congestion_fee\n"
    ctes = ctes.replace("AS year, CAST(regexp_extract(source_file, '_tripdata_(\\d{4})-(\\d{2})', 2) AS INTEGER) AS month\nFROM (",
                        "AS year, CAST(regexp_extract(source_file, '_tripdata_(\\d{4})-(\\d{2})', 2) AS INTEGER) AS month" + fee + "FROM (")
    ctes = ctes.replace("taxi_type, congestion_surcharge\nFROM yellow_silver", "taxi_type, congestion_surcharge" + fee + "FROM yellow_silver")
    ctes = ctes.replace("CAST(0.0 AS DOUBLE) AS airport_fee, taxi_type\nFROM green_staged",
                        "CAST(0.0 AS DOUBLE) AS airport_fee, taxi_type, CAST(NULL AS DOUBLE) AS cbd_congestion_fee\nFROM green_staged")
    ctes = ctes.replace("airport_fee, taxi_type\nFROM yellow_staged", "airport_fee, taxi_type" + fee + "FROM yellow_staged")
    ctes = ctes.replace("taxi_type ASC NULLS FIRST\n", "taxi_type ASC NULLS FIRST, cbd_congestion_fee ASC NULLS FIRST\n")
    return ctes.replace("payment_type_description\nFROM deduped", "payment_type_description" + fee + "FROM deduped")


CATCH_UP_MIXED_LAYOUTS_SQL = _all_layouts_sql("fee") + "SELECT * EXCLUDE (cbd_congestion_fee), cbd_congestion_fee FROM fact"
#: The monthly summary over files of both layouts.
ALL_LAYOUTS_SUMMARY_SQL = _all_layouts_sql("") + MONTHLY_SUMMARY_SQL[len(TRIP_FACT_CTES):]

PUBLISH_WAREHOUSE_SQL = f"""
WITH fact AS ({BUILD_TRIP_FACT_SQL}), summary AS ({MONTHLY_SUMMARY_SQL}), boroughs AS ({BOROUGH_REPORT_SQL}),
airport AS ({AIRPORT_REPORT_SQL})
SELECT 'fct_taxi_trips' AS relation_name, 'table' AS kind, count(*) AS row_count,
       min(pickup_month) AS first_month, max(pickup_month) AS last_month FROM fact
UNION ALL SELECT 'rpt_monthly_summary', 'table', count(*), min(report_month), max(report_month) FROM summary
UNION ALL SELECT 'borough', 'table', count(*), min(report_month), max(report_month) FROM boroughs
UNION ALL SELECT 'airport_fee', 'view', count(*), min(pickup_month), max(pickup_month) FROM airport
UNION ALL SELECT 'dim_zone', 'view', count(*), NULL, NULL FROM taxi_zones
"""
UPSERT_FACT_SQL = _merged_fact_sql("source_file LIKE '%_2024-03.parquet'")
BACKFILL_SLICES_SQL = _merged_fact_sql("true")
UPDATE_TRIP_FACT_MONTH_SQL = BUILD_TRIP_FACT_SQL
REFRESH_MONTHLY_SUMMARY_SQL = MONTHLY_SUMMARY_SQL
REFRESH_BOROUGH_REPORT_SQL = BOROUGH_REPORT_SQL
RERUN_MONTH_IDEMPOTENT_SQL = BOROUGH_REPORT_SQL.replace(
    "FROM fact WHERE payment_type NOT IN (4, 6)",
    "FROM fact WHERE payment_type NOT IN (4, 6) AND pickup_month = DATE '2024-02-01'")

_CHANGED = " OR ".join(f"b.{c} IS DISTINCT FROM n.{c}" for c in FACT_COLUMNS if c != "trip_id")

BACKFILL_CHANGE_LOG_SQL = (TRIP_FACT_CTES + trip_fact_ctes("yellow_resend", None, "r_", lead=",") + f""",
before AS (SELECT * FROM fact WHERE taxi_type = 'yellow'
           AND pickup_month IN (SELECT DISTINCT pickup_month FROM r_yellow_staged)),
j AS (SELECT b.trip_id AS b_id, n.trip_id AS n_id,
             coalesce(n.taxi_type, b.taxi_type) AS taxi_type, coalesce(n.vendor_id, b.vendor_id) AS vendor_id,
             coalesce(n.pickup_datetime, b.pickup_datetime) AS pickup_datetime,
             coalesce(n.pickup_location_id, b.pickup_location_id) AS pickup_location_id,
             b.total_amount AS old_total, n.total_amount AS new_total,
             CASE WHEN b.trip_id IS NULL THEN 'inserted' WHEN n.trip_id IS NULL THEN 'stale'
                  WHEN {_CHANGED} THEN 'updated' END AS change
      FROM before b FULL JOIN r_fact n ON b.trip_id = n.trip_id)
SELECT taxi_type, vendor_id, pickup_datetime, pickup_location_id, change,
       old_total AS old_total_amount,
       CASE WHEN n_id IS NULL THEN old_total ELSE new_total END AS new_total_amount
FROM j WHERE change IS NOT NULL
""")

# Silver yellow rows of files in the newer layout, with their extra fee column last.
_RESEND_SILVER_SQL, YELLOW_RECENT_SILVER_SQL = (
    YELLOW_SILVER_SQL.replace("FROM yellow_trips", f"FROM {table}").replace("AS month\n", "AS month, cbd_congestion_fee\n")
    for table in ("yellow_resend", "yellow_recent"))

INGEST_SCHEMA_DRIFT_SQL = TRIP_FACT_CTES + f""",
resend_silver AS ({_RESEND_SILVER_SQL})
SELECT y.*, CAST(NULL AS DOUBLE) AS cbd_congestion_fee FROM yellow_silver y
WHERE NOT EXISTS (SELECT 1 FROM resend_silver r WHERE r.year = y.year AND r.month = y.month)
UNION ALL SELECT * FROM resend_silver
"""

QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN NOT coalesce({in_window_sql('tpep_pickup_datetime')}, false) THEN 'outside_month'
                 WHEN VendorID IS NULL THEN 'unknown_vendor' END AS reason
  FROM yellow_trips) WHERE reason IS NOT NULL
"""


def _reroute_sql(table: str, prefix: str) -> str:
    ts = f"{prefix}_pickup_datetime"
    return f"""
SELECT {SERVICE_SQL} AS taxi_type, CAST(year({ts}) AS INTEGER) AS year,
       CAST(month({ts}) AS INTEGER) AS month,
       {FILE_YEAR_SQL} = year({ts}) AND {FILE_MONTH_SQL} = month({ts}) AS own
FROM {table} WHERE {ts} IS NOT NULL
"""


REROUTE_STRAY_ROWS_SQL = f"""
SELECT taxi_type, year, month, count(*) FILTER (WHERE own) AS own_rows,
       count(*) FILTER (WHERE NOT own) AS rerouted_rows
FROM ({_reroute_sql('yellow_trips', 'tpep')} UNION ALL {_reroute_sql('green_trips', 'lpep')})
GROUP BY 1, 2, 3
"""


def _borough_rows_sql(source: str, where: str = "true") -> str:
    """The borough report over a fact-shaped relation, as a SELECT."""
    body = BOROUGH_REPORT_SQL[len(TRIP_FACT_CTES):]
    return body.replace("FROM fact WHERE payment_type NOT IN (4, 6)",
                        f"FROM {source} WHERE payment_type NOT IN (4, 6) AND {where}")


UPSERT_REPORT_SQL = (TRIP_FACT_CTES + trip_fact_ctes(
    "(SELECT * FROM yellow_resend WHERE source_file LIKE '%_2024-03.parquet')", None, "r_", lead=",")
    + f""",
merged AS (SELECT * FROM fact WHERE trip_id NOT IN (SELECT trip_id FROM r_fact)
           UNION ALL SELECT * FROM r_fact),
old_report AS ({_borough_rows_sql('fact')}),
batch AS ({_borough_rows_sql('merged', "pickup_month = DATE '2024-03-01'")})
SELECT * FROM old_report o
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.report_month IS NOT DISTINCT FROM o.report_month
                  AND b.pickup_borough IS NOT DISTINCT FROM o.pickup_borough
                  AND b.trip_category IS NOT DISTINCT FROM o.trip_category)
UNION ALL SELECT * FROM batch
""")
