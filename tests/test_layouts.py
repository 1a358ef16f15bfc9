"""Folders with monthly files of the older and the newer layout, in batch and as a stream."""

from __future__ import annotations

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from farebox.plans import ingest
from farebox.plans.layout import Landing, Warehouse
from farebox.session import remove_own_folder, scratch_folder
from farebox.sources import raw as rawsrc
from farebox.sources import tables
from farebox.streaming import streams

SCALE = "sf0.001"
MONTHS = {"2024-02": "yellow_trips", "2024-03": "yellow_trips", "2024-10": "yellow_resend", "2025-03": "yellow_recent"}


def _land(spark, folder, months=MONTHS):
    """One file for each month, as delivered: the rows do not name it. Returns the rows of each that lie in its month."""
    landing, inside = Landing(spark, data_dir(SCALE)), {}
    for month, table in months.items():
        rows = spark.read.parquet(landing.path(table)).where(F.col("source_file").endswith(f"{month}.parquet"))
        rows.drop("source_file").coalesce(1).write.parquet(f"{folder}/yellow_tripdata_{month}.parquet")
        year, number = map(int, month.split("-"))
        inside[year, number] = rawsrc.filter_literal_month(rows, year, number, "tpep_pickup_datetime").count()
    return inside


@pytest.fixture(scope="module")
def landed(spark):
    folder = scratch_folder(spark, "both-layouts")
    return folder, _land(spark, folder)


def _stored(spark, path):
    return {(r["year"], r["month"]): (r["n"], r["fees"]) for r in tables.read_table(spark, path).groupBy("year", "month").agg(
        F.count("*").alias("n"), F.count("cbd_congestion_fee").alias("fees")).collect()}


def test_two_layouts_are_two_frames(spark, landed):
    folder, _ = landed
    layouts = rawsrc.scan_layouts(spark, folder)
    assert sorted(len(df.columns) for df in layouts) == [20, 21]
    files = [f for df in layouts for f in df.inputFiles()]
    assert len(files) == len(set(files)) == len(MONTHS)


def test_a_month_opens_only_its_own_files(spark, landed):
    folder, inside = landed
    (layout,) = rawsrc.scan_layouts(spark, folder, year=2024, month=10)
    assert ["2024-10" in f for f in layout.inputFiles()] == [True]
    wh = Warehouse.fresh(spark, "one-month")
    assert ingest.ingest_month(spark, folder, wh, "yellow", 2024, 10) == inside[2024, 10] > 0
    assert ingest.ingest_month(spark, folder, wh, "yellow", 2030, 1) == 0
    assert rawsrc.scan_raw_month(spark, folder, "yellow", 2025, 3).columns[-2:] == ["cbd_congestion_fee", "source_file"]


def test_quarantine_and_rerouting_take_both_layouts(spark, landed):
    folder, inside = landed
    wh = Warehouse.fresh(spark, "both-layouts")
    ingest.ingest_with_quarantine(spark, folder, wh, "yellow")
    kept, rejected = (tables.read_table(spark, p) for p in (wh.silver("yellow"), wh.quarantine("yellow")))
    every = rawsrc.scan_raw(spark, folder).count()
    assert kept.count() + rejected.count() == every
    assert rejected.where("reason = 'outside_month'").count() == every - sum(inside.values())
    ingest.ingest_by_pickup_month(spark, folder, wh, "yellow")
    own = tables.read_table(spark, wh.rerouted_silver("yellow")).where("NOT rerouted")
    assert own.count() == sum(inside.values()) and own.where("cbd_congestion_fee IS NOT NULL").count() > 0


def test_newer_layout_lands_in_the_middle_of_a_stream(spark):
    folder, wh = scratch_folder(spark, "stream-layouts"), Warehouse.fresh(spark, "stream-layouts")
    run = lambda: streams.start_silver_ingest(spark, f"{folder}/in", wh, "yellow", f"{folder}/ckpt").awaitTermination()
    older = {m: t for m, t in MONTHS.items() if t == "yellow_trips"}
    inside = _land(spark, f"{folder}/in", older)
    run()
    inside |= _land(spark, f"{folder}/in", {m: t for m, t in MONTHS.items() if m not in older})
    run()
    stored = _stored(spark, wh.silver("yellow"))
    assert {m: n for m, (n, _) in stored.items()} == inside
    assert stored[2024, 2][1] == 0 < stored[2025, 3][1]


def test_a_replayed_micro_batch_adds_nothing(spark):
    """The stream stops after its rows are stored but before it records that; a batch had stored the month before."""
    folder, wh = scratch_folder(spark, "replay"), Warehouse.fresh(spark, "replay")
    inside = _land(spark, f"{folder}/in", {"2024-02": "yellow_trips"})
    ingest.ingest_all_months(spark, f"{folder}/in", wh, "yellow")
    run = lambda: streams.start_silver_ingest(spark, f"{folder}/in", wh, "yellow", f"{folder}/ckpt").awaitTermination()
    run()
    assert tables.read_table(spark, wh.silver("yellow")).count() == 2 * inside[2024, 2]
    remove_own_folder(spark, f"{folder}/ckpt/commits")
    run()
    assert tables.read_table(spark, wh.silver("yellow")).count() == 2 * inside[2024, 2]
