"""Writing jobs: what they store, read back, against expected-result SQL, plus
the guarantees about partitions they must not touch."""

import pytest
from helpers import assert_matches_sql, data_dir, duck_rows, rows_match
from pyspark.sql import functions as F

from farebox.plans import ingest, refresh
from farebox.plans import state_jobs as S
from farebox.plans.layout import Landing, Warehouse
from farebox.sources import tables

SCALE = "sf0.001"

PAIRS = {
    "ingest_yellow_month": (S.ingest_yellow_month, S.INGEST_YELLOW_MONTH_SQL),
    "ingest_green_month": (S.ingest_green_month, S.INGEST_GREEN_MONTH_SQL),
    "ingest_history": (S.ingest_history, S.INGEST_HISTORY_SQL),
    "register_silver_tables": (S.register_silver_tables, S.REGISTER_SILVER_TABLES_SQL),
    "scan_month_partition": (S.scan_month_partition, S.SCAN_MONTH_PARTITION_SQL),
    "ingest_schema_drift": (S.ingest_schema_drift, S.INGEST_SCHEMA_DRIFT_SQL),
    "quarantine_rejected_rows": (S.quarantine_rejected_rows, S.QUARANTINE_REJECTED_ROWS_SQL),
    "reroute_stray_rows": (S.reroute_stray_rows, S.REROUTE_STRAY_ROWS_SQL),
    "build_trip_fact": (S.build_trip_fact, S.BUILD_TRIP_FACT_SQL),
    "update_trip_fact_month": (S.update_trip_fact_month, S.UPDATE_TRIP_FACT_MONTH_SQL),
    "monthly_run": (S.monthly_run, S.MONTHLY_RUN_SQL),
    "rerun_month_idempotent": (S.rerun_month_idempotent, S.RERUN_MONTH_IDEMPOTENT_SQL),
    "refresh_monthly_summary": (S.refresh_monthly_summary, S.REFRESH_MONTHLY_SUMMARY_SQL),
    "refresh_borough_report": (S.refresh_borough_report, S.REFRESH_BOROUGH_REPORT_SQL),
    "upsert_fact": (S.upsert_fact, S.UPSERT_FACT_SQL),
    "backfill_slices": (S.backfill_slices, S.BACKFILL_SLICES_SQL),
    "backfill_change_log": (S.backfill_change_log, S.BACKFILL_CHANGE_LOG_SQL),
    "upsert_report": (S.upsert_report, S.UPSERT_REPORT_SQL),
    "backfill_services": (S.backfill_services, S.BACKFILL_SERVICES_SQL),
    "purge_withdrawn_trips": (S.purge_withdrawn_trips, S.PURGE_WITHDRAWN_TRIPS_SQL),
    "trip_history": (S.trip_history, S.TRIP_HISTORY_SQL),
    "catch_up_mixed_layouts": (S.catch_up_mixed_layouts, S.CATCH_UP_MIXED_LAYOUTS_SQL),
    "publish_warehouse": (S.publish_warehouse, S.PUBLISH_WAREHOUSE_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_state_job_matches_expected_sql(spark, name):
    job, sql = PAIRS[name]
    assert_matches_sql(job(spark, data_dir(SCALE)), sql, SCALE)


@pytest.mark.parametrize("name", ["build_trip_fact", "backfill_slices", "backfill_change_log",
                                  "ingest_schema_drift", "quarantine_rejected_rows", "upsert_report",
                                  "rerun_month_idempotent", "reroute_stray_rows", "ingest_history",
                                  "monthly_run", "backfill_services", "purge_withdrawn_trips",
                                  "trip_history", "catch_up_mixed_layouts", "publish_warehouse"])
def test_state_job_on_odd_rows(spark, name):
    job, sql = PAIRS[name]
    assert_matches_sql(job(spark, data_dir("odd")), sql, "odd")


def test_append_new_columns_widens_only_batch_rows(spark):
    out = S.append_new_columns(spark, data_dir(SCALE))
    assert out.columns[-1] == "cbd_congestion_fee"
    with_fee = out.where(F.col("cbd_congestion_fee").isNotNull())
    assert with_fee.where(F.col("pickup_month") != F.lit("2024-10-01").cast("date")).count() == 0
    assert with_fee.count() > 0
    # Apart from the new column the rows are those of a plain merge of that month.
    cols, expected = duck_rows(S._merged_fact_sql("source_file LIKE '%_2024-10.parquet'"), SCALE)
    ok, why = rows_match([tuple(r)[:-1] for r in out.collect()], expected)
    assert ok, why


def test_month_upsert_rewrites_only_its_partition(spark):
    landing = Landing(spark, data_dir(SCALE))
    wh = Warehouse.fresh(spark, "partition-check")
    for s in ("yellow", "green"):
        ingest.ingest_all_months(spark, landing.raw_path(s), wh, s)
    refresh.build_fact(spark, landing, wh)
    jvm = spark.sparkContext._jvm
    fs_path = jvm.org.apache.hadoop.fs.Path(wh.fact)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def stamps():
        return {st.getPath().getName(): [f.getModificationTime() for f in fs.listStatus(st.getPath())]
                for st in fs.listStatus(fs_path) if st.isDirectory()}

    before = stamps()
    refresh.update_fact_months(spark, landing, wh, [(2024, 2)])
    after = stamps()
    changed = {k for k in before if before[k] != after.get(k)}
    assert changed == {"pickup_month=2024-02-01"}


def test_empty_rerun_keeps_partition(spark):
    landing = Landing(spark, data_dir(SCALE))
    wh = Warehouse.fresh(spark, "empty-rerun")
    first = ingest.ingest_month(spark, landing.raw_path("yellow"), wh, "yellow", 2024, 1)
    # A month with no file writes nothing and leaves January alone.
    assert ingest.ingest_month(spark, landing.raw_path("yellow"), wh, "yellow", 2030, 1) == 0
    stored = ingest.read_silver(spark, wh, "yellow")
    assert stored.where((F.col("year") == 2024) & (F.col("month") == 1)).count() == first > 0


def test_monthly_run_resumes_after_any_step(spark):
    landing = Landing(spark, data_dir(SCALE))
    full = Warehouse.fresh(spark, "uninterrupted")
    refresh.monthly_run(spark, landing, full, 2024, 2)
    for stop in range(1, len(refresh.MONTHLY_RUN_STEPS)):
        wh = Warehouse.fresh(spark, "resumed")
        refresh.monthly_run(spark, landing, wh, 2024, 2, steps=refresh.MONTHLY_RUN_STEPS[:stop])
        refresh.monthly_run(spark, landing, wh, 2024, 2)
        for path in (wh.fact, wh.monthly_summary, wh.borough_report):
            ref_path = path.replace(wh.root, full.root)
            ok, why = rows_match([tuple(r) for r in tables.read_table(spark, path).collect()],
                                 [tuple(r) for r in tables.read_table(spark, ref_path).collect()])
            assert ok, (stop, path, why)
