"""Landing raw files in silver, and registering silver in the catalog.

Silver holds one folder per service, partitioned by the ``year`` and
``month`` of the file each row came in. Every ingest is a single scan and a
single partition-scoped write with no shuffle; rerunning a month replaces
exactly that month.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import expressions as X
from farebox.functions.services import service_spec
from farebox.plans.layout import Warehouse
from farebox.session import path_exists
from farebox.sources import raw as rawsrc
from farebox.sources import tables


def _existing(spark: SparkSession, raw_path: str | Iterable[str]) -> list[str]:
    return [p for p in ([raw_path] if isinstance(raw_path, str) else raw_path) if path_exists(spark, p)]


def ingest_month(spark: SparkSession, raw_path: str | Iterable[str], warehouse: Warehouse, service: str,
                 year: int, month: int) -> int:
    """Land one service's file for one month; returns the rows written.

    ``raw_path`` is one dataset or several, whose files may differ in layout;
    files named after other months are not opened.

    Rows outside the month drop, names and types become canonical and the
    rows are tagged with service and period. Only partition (year, month) is
    replaced; an empty batch (or a missing file) writes nothing.
    """
    paths = _existing(spark, raw_path)
    if not paths:
        return 0
    layouts = rawsrc.scan_layouts(spark, *paths, year=year, month=month)
    batch = rawsrc.silver_of_layouts(layouts, service_spec(service), year, month)
    return tables.write_month_partition(batch, warehouse.silver(service))


def ingest_all_months(spark: SparkSession, raw_path: str | Iterable[str], warehouse: Warehouse,
                      service: str) -> int:
    """Land every file month of a raw dataset, or of several, in one pass.

    Each row is judged against its own file's month, so this equals running
    ``ingest_month`` for every month, in any order. Partitions for months the
    dataset holds are replaced; others stay.
    """
    batch = rawsrc.silver_of_layouts(rawsrc.scan_layouts(spark, *_existing(spark, raw_path)), service_spec(service))
    return tables.write_month_partition(batch, warehouse.silver(service))


def read_silver(spark: SparkSession, warehouse: Warehouse, service: str) -> DataFrame | None:
    """The service's silver folder (newer columns read NULL in older files),
    or None when it was never written."""
    path = warehouse.silver(service)
    if not path_exists(spark, path):
        return None
    return tables.read_table(spark, path)


def silver_partition_counts(spark: SparkSession, warehouse: Warehouse, services) -> DataFrame:
    """Rows per (taxi_type, year, month) as stored in silver."""
    parts = []
    for s in services:
        silver = read_silver(spark, warehouse, s)
        if silver is not None:
            parts.append(silver.groupBy("year", "month").agg(F.count(F.lit(1)).alias("silver_rows"))
                         .select(F.lit(s).alias("taxi_type"), "year", "month", "silver_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_silver(spark: SparkSession, warehouse: Warehouse, services) -> dict:
    """(Re)create one catalog table per service over its silver folder with
    every partition discovered. Services never ingested are skipped."""
    names = {}
    for s in services:
        if path_exists(spark, warehouse.silver(s)):
            names[s] = tables.register_external_table(
                spark, warehouse.database, f"ext_{s}_taxi", warehouse.silver(s),
                warehouse.catalog_location)
    return names


def rejection_reason(raw: DataFrame) -> F.Column:
    """Why a raw row is rejected at ingest: ``outside_month`` when its pickup is
    outside its file's month, else ``unknown_vendor`` when it has no vendor,
    else NULL (accepted)."""
    pick = rawsrc.raw_column(raw, rawsrc.PICKUP_CANDIDATES)
    vendor = rawsrc.raw_column(raw, ("vendorid",))
    inside = F.coalesce(rawsrc.in_file_window(pick), F.lit(False))
    return (F.when(~inside, F.lit("outside_month"))
            .when(F.col(vendor).isNull(), F.lit("unknown_vendor")))


def ingest_with_quarantine(spark: SparkSession, raw_path: str, warehouse: Warehouse,
                           service: str) -> None:
    """Land every file month, writing each rejected raw row with its reason to
    the service's quarantine (partitioned by file month) and the rest to
    silver. Rejected plus accepted rows equal the input."""
    raw = rawsrc.scan_raw(spark, raw_path)
    classified = raw.withColumn("reason", rejection_reason(raw))
    fy, fm = X.file_month_parts(rawsrc.SOURCE_FILE)
    rejected = (classified.where(F.col("reason").isNotNull())
                .withColumns({"year": fy, "month": fm}))
    tables.write_month_partition(rejected, warehouse.quarantine(service))
    accepted = classified.where(F.col("reason").isNull()).drop("reason")
    batch = rawsrc.silver_rows(accepted, service_spec(service))
    tables.write_month_partition(batch, warehouse.silver(service))


def ingest_by_pickup_month(spark: SparkSession, raw_path: str, warehouse: Warehouse,
                           service: str) -> None:
    """Land every row in the partition of the month its pickup falls in,
    whichever file delivered it; rows with no pickup time drop. A
    ``rerouted`` flag marks rows that came in another month's file. Each
    partition is divided by the delivering file's month, so landing one file
    again replaces its own rows and no other file's."""
    raw = rawsrc.scan_raw(spark, raw_path)
    rows = rawsrc.conform_types(rawsrc.canonicalize(raw), service_spec(service))
    rows = rows.where(F.col("pickup_datetime").isNotNull())
    fy, fm = X.file_month_parts(rawsrc.SOURCE_FILE)
    py, pm = F.year("pickup_datetime"), F.month("pickup_datetime")
    tagged = rows.withColumns({
        "taxi_type": X.service_from_file(rawsrc.SOURCE_FILE),
        "rerouted": ~((fy == py) & (fm == pm)),
        "year": py.cast("int"), "month": pm.cast("int"),
        "file_month": F.format_string("%04d-%02d", fy.cast("int"), fm.cast("int"))})
    tables.write_month_partition(tagged.drop(rawsrc.SOURCE_FILE), warehouse.rerouted_silver(service),
                                 ("year", "month", "file_month"))
