"""A write that stops at any point can be completed or repeated, and no row is lost."""

from __future__ import annotations

import pytest
from helpers import data_dir, rows_match

from farebox.functions.services import FACT_COLUMNS
from farebox.plans import ingest, refresh
from farebox.plans.layout import Landing, Warehouse
from farebox.session import path_exists, remove_own_folder, scratch_folder
from farebox.sources import commits, tables

SCALE = "sf0.001"


class Stopped(Exception):
    """The made-up end of a job in the middle of a write."""


def _stop_at(monkeypatch, step, table, partition):
    """Let the next write to ``table`` stop: before it is committed, right after, or with a partition gone."""
    write_file, bring_in = commits.write_small_file, commits._apply

    def no_marker(spark, path, text):
        if path.endswith(commits.COMMITTED) and f"/{table}/" in path:
            raise Stopped
        write_file(spark, path, text)

    def not_brought_in(spark, own, path):
        if path.endswith(table):
            if step == "replacing":
                remove_own_folder(spark, f"{path}/{partition}")  # what a stop inside Spark's overwrite leaves
            raise Stopped
        bring_in(spark, own, path)

    if step == "writing":
        monkeypatch.setattr(commits, "write_small_file", no_marker)
    else:
        monkeypatch.setattr(commits, "_apply", not_brought_in)


def test_backfill_stopped_at_any_point(spark, monkeypatch):
    landing = Landing(spark, data_dir(SCALE))

    def built(label):
        wh = Warehouse.fresh(spark, label)
        for s in ("yellow", "green"):
            ingest.ingest_all_months(spark, landing.raw_path(s), wh, s)
        refresh.build_fact(spark, landing, wh, months=[(2024, 3), (2024, 4)])
        refresh.replace_report_months(spark, wh, ["2024-03-01", "2024-04-01"])
        return wh

    backfill = lambda wh: refresh.backfill(spark, landing, wh, landing.resend_path("yellow"), "yellow", [(2024, 3)])
    state = lambda wh: [[tuple(r) for r in tables.read_table(spark, p).select(*columns).collect()] for p, columns in (
        (wh.fact, FACT_COLUMNS), (wh.monthly_summary, ["*"]), (wh.borough_report, ["*"]))]
    unbroken = built("unbroken")
    backfill(unbroken)
    wanted = state(unbroken)
    for step, table, partition in (
            ("writing", "trips", ""), ("committed", "yellow", ""), ("replacing", "yellow", "year=2024/month=3"),
            ("replacing", "trips", "pickup_month=2024-03-01"), ("replacing", "monthly_summary", "report_month=2024-03-01")):
        wh = built("stopped")
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            _stop_at(patch, step, table, partition)
            backfill(wh)
        backfill(wh)
        for got, right in zip(state(wh), wanted):
            ok, why = rows_match(got, right)
            assert ok, (step, table, why)


def test_counts_and_single_run(spark):
    """Counts are those of the batch, whose plan runs once; a named write takes place once."""
    path, runs = scratch_folder(spark, "counted"), spark.sparkContext.accumulator(0)

    def batch(first, n, value):
        def rows(parts):
            runs.add(1)
            yield from parts
        return spark.range(first, first + n, numPartitions=1).mapInPandas(rows, "id long").selectExpr(
            "id", f"{value} AS value", "id % 2 AS part")

    assert tables.write_month_partition(batch(0, 50, 1), path, ("part",)) == 50 and runs.value == 1
    assert tables.upsert(spark, path, batch(40, 20, 2), ["id"], "part") == {"batch_rows": 20, "kept_rows": 40}
    assert runs.value == 2
    for value in (3, 4):
        tables.write_month_partition(batch(0, 2, value), path, ("part",), name="once")
    assert sorted(map(tuple, spark.read.parquet(path).select("id", "value").collect())) == [(0, 3), (1, 3)]
    nowhere = scratch_folder(spark, "nothing")
    assert tables.write_month_partition(batch(0, 0, 1), nowhere, ("part",)) == 0 and not path_exists(spark, nowhere)
