"""Physical-plan checks: filters reach the scan, lookups broadcast, the
deduplication cuts repeated keys before its shuffle, reads of stored tables
prune partitions, and nothing runs in Python."""

import contextlib
import io
import re

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from farebox.functions.services import service_spec
from farebox.operators import reports
from farebox.plans import analytics_jobs, ingest, quality_jobs, refresh, report_jobs, trip_jobs
from farebox.plans.layout import Landing, Warehouse
from farebox.sources import raw as rawsrc

SCALE = "sf0.001"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_month_scan_pushes_file_and_window_filters(spark):
    raw = rawsrc.scan_raw_month(spark, Landing(spark, data_dir(SCALE)).raw_path("yellow"), "yellow", 2024, 2)
    plan = plan_of(rawsrc.silver_rows(raw, service_spec("yellow"), 2024, 2))
    assert "StringEndsWith(source_file,yellow_tripdata_2024-02.parquet)" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-02-01T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2024-03-01T00:00)" in plan


def test_fact_plan_broadcasts_lookups_and_limits_before_shuffle(spark):
    plan = plan_of(Landing(spark, data_dir(SCALE)).fact())
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "row_number(), 1, Partial" in plan and "row_number(), 1, Final" in plan


def test_report_reads_only_needed_columns(spark):
    # The deduplication tie-break reads every union column; the surcharge it drops is pruned.
    plan = plan_of(report_jobs.monthly_summary(spark, data_dir(SCALE)))
    yellow_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "Airport_fee" in line]
    assert yellow_scan and "congestion_surcharge" not in yellow_scan[0]


def test_stored_fact_reads_prune_partitions(spark):
    landing = Landing(spark, data_dir(SCALE))
    wh = Warehouse.fresh(spark, "plans")
    for s in ("yellow", "green"):
        ingest.ingest_all_months(spark, landing.raw_path(s), wh, s)
    refresh.build_fact(spark, landing, wh)
    fact = refresh.read_fact(spark, wh)
    plan = plan_of(reports.monthly_summary(fact.where(F.month("pickup_month") == 2)))
    assert "PartitionFilters: [isnotnull(pickup_month" in plan and "month(pickup_month" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "pickup_zone" not in read and "trip_id" not in read
    plan = plan_of(reports.monthly_summary(reports.filter_pickup_months(
        fact, [F.lit("2024-02-01").cast("date")])))
    assert "PartitionFilters: [" in plan and "2024-02-01" in plan


@pytest.mark.parametrize("job", [trip_jobs.unified_trips, report_jobs.borough_report,
                                 analytics_jobs.duration_percentiles_by_borough,
                                 analytics_jobs.top_routes_by_month, quality_jobs.data_quality_by_file,
                                 quality_jobs.implausible_trips])
def test_no_python_evaluation(spark, job):
    plan = plan_of(job(spark, data_dir(SCALE)))
    assert not any(node in plan for node in PYTHON_NODES)


def test_upsert_reads_only_touched_partitions(spark, monkeypatch):
    from farebox.sources import tables
    landing = Landing(spark, data_dir(SCALE))
    wh = Warehouse.fresh(spark, "upsert-plan")
    for s in ("yellow", "green"):
        ingest.ingest_all_months(spark, landing.raw_path(s), wh, s)
    refresh.build_fact(spark, landing, wh)
    seen = []
    real_write = tables.write_month_partition

    def spy(df, path, cols=("year", "month"), name=None):
        seen.append(plan_of(df))
        return real_write(df, path, cols, name)

    monkeypatch.setattr(tables, "write_month_partition", spy)
    refresh.update_fact_months(spark, landing, wh, [(2024, 2)])
    fact_scans = [line for line in seen[-1].splitlines()
                  if line.startswith("Location:") and "fact/trips" in line]
    assert fact_scans
    for line in fact_scans:
        assert re.findall(r"pickup_month=[0-9-]+", line) == ["pickup_month=2024-02-01"]


def test_monthly_staging_through_catalog_prunes_partitions(spark):
    landing = Landing(spark, data_dir(SCALE))
    wh = Warehouse.fresh(spark, "catalog-plan")
    for s in ("yellow", "green"):
        ingest.ingest_all_months(spark, landing.raw_path(s), wh, s)
    names = ingest.register_silver(spark, wh, ("yellow", "green"))
    plan = plan_of(refresh.silver_batch(spark, wh, ("green", "yellow"), [(2024, 2)], catalog=names))
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert len(filters) == 2
    for line in filters:
        assert re.search(r"\(year#\d+ = 2024\)", line) and re.search(r"\(month#\d+ = 2\)", line)


def test_full_build_shuffles_trips_without_ids_and_zones(spark, monkeypatch):
    landing, wh = Landing(spark, data_dir(SCALE)), Warehouse.fresh(spark)
    for service in ("yellow", "green"):
        ingest.ingest_all_months(spark, landing.raw_path(service), wh, service)
    written = []
    monkeypatch.setattr(refresh.tables, "write_month_partition", lambda batch, *_: written.append(batch))
    refresh.build_fact(spark, landing, wh)
    by_month = [step for step in plan_of(written[0]).split("\n\n") if "REBALANCE_PARTITIONS_BY_COL" in step]
    assert len(by_month) == 1
    assert "pickup_month" in by_month[0] and "trip_id" not in by_month[0] and "zone" not in by_month[0]


def test_full_build_shuffles_trips_once(spark, monkeypatch):
    """The shuffle that brings a month's trips together also serves their deduplication."""
    landing, wh = Landing(spark, data_dir(SCALE)), Warehouse.fresh(spark)
    ingest.ingest_all_months(spark, landing.raw_path("yellow"), wh, "yellow")
    written = []
    monkeypatch.setattr(refresh.tables, "write_month_partition", lambda batch, *_: written.append(batch))
    refresh.build_fact(spark, landing, wh)
    assert plan_of(written[0]).count("Arguments: hashpartitioning(") == 1
