"""Writes keep every row when data arrives in pieces, in other layouts, late or again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.functions.services import TRIP_KEY_REPORT_ORDER
from farebox.plans import ingest, refresh
from farebox.plans.layout import Landing, Warehouse
from farebox.session import parquet_files, path_exists, scratch_folder, total_file_bytes
from farebox.sources import raw as rawsrc
from farebox.sources import tables
from farebox.streaming import streams
from helpers import data_dir

SCALE = "sf0.001"


def _month(landing, year, month, service="yellow"):
    return rawsrc.select_file_month(landing.raw(service), service, year, month)


def test_rerouting_one_file_again_leaves_other_files_rows(spark):
    landing, wh = Landing(spark, data_dir(SCALE)), Warehouse.fresh(spark, "reroute-again")
    ingest.ingest_by_pickup_month(spark, landing.raw_path("yellow"), wh, "yellow")
    counts = lambda: sorted(map(tuple, tables.read_table(spark, wh.rerouted_silver("yellow"))
                                .groupBy("year", "month").count().collect()))
    before = counts()
    again = scratch_folder(spark, "one-file")
    _month(landing, 2024, 2).write.parquet(again)
    ingest.ingest_by_pickup_month(spark, again, wh, "yellow")
    assert counts() == before


def test_a_month_streamed_in_parts_keeps_all_rows(spark):
    landing, wh = Landing(spark, data_dir(SCALE)), Warehouse.fresh(spark, "parts")
    month, root = _month(landing, 2024, 3), scratch_folder(spark, "parts")
    run = lambda: streams.start_silver_ingest(spark, f"{root}/in", wh, "yellow", f"{root}/ckpt").awaitTermination()
    for part in range(3):
        month.where(F.pmod(F.hash("tpep_pickup_datetime"), F.lit(3)) == part).coalesce(1).write.parquet(f"{root}/in/{part}")
        if part != 1:
            run()
    expected = rawsrc.filter_month_window(rawsrc.canonicalize(month)).count()
    assert tables.read_table(spark, wh.silver("yellow")).count() == expected


def test_streamed_dedup_keeps_trips_of_a_service_that_lags(spark):
    landing, root = Landing(spark, data_dir(SCALE)), scratch_folder(spark, "lagging")
    for service, months in (("yellow", (1, 2)), ("green", (5, 6))):
        for m in months:
            _month(landing, 2024, m, service).coalesce(1).write.parquet(f"{root}/{service}/{m}")
    dirs = {s: f"{root}/{s}" for s in ("yellow", "green")}
    streams.start_trip_dedup(spark, dirs, f"{root}/out", f"{root}/ckpt").awaitTermination()
    trips = landing.unified()
    month = F.month("pickup_datetime")
    expected = trips.where((F.year("pickup_datetime") == 2024) & (
        (F.col("taxi_type") == "yellow") & month.isin(1, 2) | (F.col("taxi_type") == "green") & month.isin(5, 6)))
    got = spark.read.parquet(f"{root}/out")
    assert got.count() == got.select(*TRIP_KEY_REPORT_ORDER).distinct().count() == expected.count()


def test_empty_batch_creates_nothing(spark):
    landing, wh = Landing(spark, data_dir(SCALE)), Warehouse.fresh(spark, "nothing")
    assert ingest.ingest_month(spark, landing.raw_path("green"), wh, "green", 2031, 1) == 0
    assert not path_exists(spark, wh.silver("green"))


def test_monthly_files_of_both_layouts(spark):
    landing, wh, folder = Landing(spark, data_dir(SCALE)), Warehouse.fresh(spark, "layouts"), scratch_folder(spark, "files")
    newer = landing.resend("yellow").where(F.col("source_file").endswith("2024-10.parquet"))
    for name, rows in (("2024-02", _month(landing, 2024, 2)), ("2024-10", newer)):
        rows.drop("source_file").coalesce(1).write.parquet(f"{folder}/yellow_tripdata_{name}.parquet")
    ingest.ingest_all_months(spark, folder, wh, "yellow")
    silver = tables.read_table(spark, wh.silver("yellow"))
    months = {r["month"]: (r["n"], r["fees"]) for r in silver.groupBy("month").agg(
        F.count("*").alias("n"), F.count("cbd_congestion_fee").alias("fees")).collect()}
    assert set(months) == {2, 10} and months[2][1] == 0 < months[10][1] <= months[10][0]


def test_every_file_of_a_landing_folder_counts(spark):
    landing, wh, folder = Landing(spark, data_dir(SCALE)), Warehouse.fresh(spark, "parts"), scratch_folder(spark, "files")
    rows = _month(landing, 2024, 2).drop("source_file").coalesce(1)
    for name in ("2024-02", "2024-02_part2", "2024-02.snappy"):
        rows.write.parquet(f"{folder}/yellow_tripdata_{name}.parquet")
    ingest.ingest_all_months(spark, folder, wh, "yellow")
    once = rawsrc.filter_literal_month(rows, 2024, 2, "tpep_pickup_datetime").count()
    assert tables.read_table(spark, wh.silver("yellow")).count() == 3 * once > 0
    assert ingest.ingest_month(spark, folder, Warehouse.fresh(spark, "month"), "yellow", 2024, 2) == 3 * once
    rows.write.parquet(f"{folder}/late.parquet")
    with pytest.raises(ValueError, match="late.parquet"):
        ingest.ingest_all_months(spark, folder, wh, "yellow")


def test_backfills_of_both_services_keep_the_log_and_the_new_fee(spark):
    landing, wh = Landing(spark, data_dir(SCALE)), Warehouse.fresh(spark, "backfills")
    for s in ("yellow", "green"):
        ingest.ingest_all_months(spark, landing.raw_path(s), wh, s)
    refresh.build_fact(spark, landing, wh)
    refresh.replace_report_months(spark, wh, ["2024-03-01", "2024-08-01"])
    months = {"yellow": [(2024, 3)], "green": [(2024, 3), (2024, 8)]}
    corrections = {s: (landing.resend_path(s), m) for s, m in months.items()}
    refresh.backfill_services(spark, landing, wh, corrections)
    log = refresh.read_change_log(spark, wh).count()
    refresh.backfill_services(spark, landing, wh, corrections)
    after = refresh.read_change_log(spark, wh)
    assert after.count() > log > 0 and after.where("change = 'updated'").count() > 0
    fact = refresh.read_fact(spark, wh, merge_schema=True)
    assert {r[0] for r in fact.where("cbd_congestion_fee IS NOT NULL").select("taxi_type").distinct().collect()} == {
        "yellow", "green"}


def test_stored_trip_ids_take_little_more_than_their_bits(spark):
    """An id has 128 bits in 32 characters."""
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("trip_id"), F.lit(1).alias("month"))
    target = scratch_folder(spark, "ids")
    for _ in range(2):
        tables.write_month_partition(ids, target, ("month",))
        assert total_file_bytes(spark, parquet_files(spark, target)) < 20_000 * 22
    staged, where = tables.stage(spark, ids, "staged-ids")
    assert total_file_bytes(spark, parquet_files(spark, where)) < 20_000 * 22 and staged.count() == 20_000
