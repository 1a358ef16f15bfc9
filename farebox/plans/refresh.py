"""Keeping the trip fact and the reports current.

* ``build_fact`` writes the fact from silver, partitioned by ``pickup_month``.
* ``update_fact_months`` upserts the unified trips of chosen months on
  ``trip_id``; only those months' partitions are read and rewritten.
* ``refresh_monthly_summary`` and ``refresh_borough_report`` recompute a
  slice of a report and upsert it (null-safe on the borough key).
* ``replace_report_months`` rewrites whole report months from the stored fact.
* ``monthly_run`` chains ingest, registration, fact upsert and report refresh
  as named steps; every step is idempotent, so a run stopped after any step
  is finished by running it again from the start.
* ``backfill`` reprocesses chosen services and months from corrected files
  and records what changed in the fact; ``purge_withdrawn`` then removes the
  trips that those files no longer contain.
* ``merge_arrivals`` brings rows that arrive in any order into the fact.
* ``publish`` offers the fact and the reports to readers by name.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import expressions as X
from farebox.functions.services import FACT_COLUMNS, SERVICES, TRIP_KEY_REPORT_ORDER
from farebox.operators import model, reports
from farebox.operators.staging import staged_union, union_services
from farebox.plans import ingest
from farebox.plans.layout import Landing, Warehouse
from farebox.session import path_exists, remove_own_folder
from farebox.sources import tables


def silver_batch(spark: SparkSession, warehouse: Warehouse, services=("green", "yellow"),
                 months=None, carry=None, catalog: dict | None = None) -> DataFrame | None:
    """Staged, aligned union rows of the services' silver (all months, or the
    given (year, month) pairs). A service never ingested is an empty input.

    With ``catalog`` (service to registered table name), those services are
    read through their catalog tables by partition values; others by folder.
    ``carry`` names columns that follow the fact's own; by default all that
    newer file layouts added.
    """
    silvers = {}
    for s in services:
        if catalog and s in catalog and months is not None:
            parts = [tables.scan_month_partition(spark, catalog[s], y, m) for y, m in months]
            silver = reduce(lambda a, b: a.unionByName(b), parts)
        elif months is None:
            silver = ingest.read_silver(spark, warehouse, s)
        else:
            silver = tables.read_partitions(spark, warehouse.silver(s),
                                            [{"year": y, "month": m} for y, m in months])
        if silver is not None:
            silvers[s] = silver
    if not silvers:
        return None
    if carry is None:
        carry = sorted({c for s, df in silvers.items() for c in added_columns(df, s)})
    return staged_union(silvers, SERVICES, carry)


def added_columns(silver: DataFrame, service: str) -> list[str]:
    """Silver columns that the service's own layout does not know."""
    known = {c.lower() for c in SERVICES[service].silver_types} | {"taxi_type", "year", "month"}
    return [c for c in silver.columns if c.lower() not in known]


def fact_rows(union_rows: DataFrame, landing: Landing, by_month: bool = False) -> DataFrame:
    """Unified, zone-labelled trips ready for the fact; with ``by_month``, in parts of a month."""
    return model.trip_fact(model.unified_trips(union_rows, landing.payments(), by_month), landing.dim_zone())


def read_fact(spark: SparkSession, warehouse: Warehouse, merge_schema: bool = False) -> DataFrame:
    """The stored fact in fact column order.

    Reports need only the fact's own columns, which every file has, so the
    default reads one footer for the schema; ``merge_schema`` also brings
    columns later batches added (older rows read NULL), at the cost of
    reading every file footer.
    """
    fact = tables.read_table(spark, warehouse.fact, merge_schema)
    extra = [c for c in fact.columns if c not in FACT_COLUMNS] if merge_schema else []
    return fact.select(*FACT_COLUMNS, *extra)


def build_fact(spark: SparkSession, landing: Landing, warehouse: Warehouse,
               services=("green", "yellow"), months=None) -> int:
    """Write the fact from silver (all months, or the given ones); the first
    run creates the table. Returns the rows written."""
    union = silver_batch(spark, warehouse, services, months)
    if union is None:
        return 0
    # Deduplicated in parts of a month, the trips are written as a bounded
    # number of files per month instead of one small file per (task, month).
    return tables.write_month_partition(fact_rows(union, landing, by_month=True), warehouse.fact, ("pickup_month",))


def update_fact_months(spark: SparkSession, landing: Landing, warehouse: Warehouse, months,
                       services=("green", "yellow"), carry=None, catalog: dict | None = None) -> dict:
    """Upsert the unified trips of the given (year, month) pairs on ``trip_id``.

    A trip's id fixes its pickup month, so only those months' partitions are
    touched. Trips missing from the batch stay (nothing is deleted).
    """
    union = silver_batch(spark, warehouse, services, months, carry, catalog)
    if union is None:
        return {"batch_rows": 0, "kept_rows": 0}
    return tables.upsert(spark, warehouse.fact, fact_rows(union, landing), ["trip_id"],
                         "pickup_month")


def merge_arrivals(spark: SparkSession, landing: Landing, warehouse: Warehouse, union_rows: DataFrame) -> list[str]:
    """Bring newly arrived staged rows into the fact; the pickup months they touch.

    Of all rows of a trip key, stored or new, the one stays that deduplication
    keeps, so a late arrival can replace a stored row. Rows that were merged
    before change nothing, and neither does the order of arrival.
    """
    rows, staged = tables.stage(spark, fact_rows(union_rows, landing), "arrivals")
    try:
        months = sorted(str(r[0]) for r in rows.select("pickup_month").distinct().collect())
        stored = tables.read_current(spark, warehouse.fact, [{"pickup_month": m} for m in months])
        if stored is not None:
            rows = stored.unionByName(rows, allowMissingColumns=True)
        tables.write_month_partition(model.dedup_trips(rows), warehouse.fact, ("pickup_month",))
        return months
    finally:
        remove_own_folder(spark, staged)


def refresh_monthly_summary(spark: SparkSession, warehouse: Warehouse, month_number: int) -> None:
    """Recompute the summary for pickups of one month number (any year) and
    upsert it on (report_month, taxi_type); the first run builds it whole."""
    fact = read_fact(spark, warehouse)
    if not path_exists(spark, warehouse.monthly_summary):
        tables.write_month_partition(reports.monthly_summary(fact), warehouse.monthly_summary,
                                     ("report_month",))
        return
    rows = fact.where(F.month("pickup_month") == month_number)
    tables.upsert(spark, warehouse.monthly_summary, reports.monthly_summary(rows),
                  list(reports.MONTHLY_SUMMARY_KEYS), "report_month", null_safe=True)


def refresh_borough_report(spark: SparkSession, warehouse: Warehouse,
                           also_from: str | None = None) -> None:
    """Recompute borough groups from the stored report's latest month onward
    (and from ``also_from`` when earlier) and upsert them, a NULL borough
    matching a NULL borough; the first run builds the report whole."""
    fact = read_fact(spark, warehouse)
    if not path_exists(spark, warehouse.borough_report):
        tables.write_month_partition(reports.borough_report(fact), warehouse.borough_report,
                                     ("report_month",))
        return
    stored = tables.read_table(spark, warehouse.borough_report)
    latest = stored.select(F.max("report_month")).scalar()
    if also_from is not None:
        latest = F.least(latest, F.lit(also_from).cast("date"))
    rows = fact.where(F.col("pickup_month") >= latest)
    tables.upsert(spark, warehouse.borough_report, reports.borough_report(rows),
                  list(reports.BOROUGH_REPORT_KEYS), "report_month", null_safe=True)


def replace_report_months(spark: SparkSession, warehouse: Warehouse, month_starts) -> None:
    """Rewrite the monthly summary and borough report rows of whole months
    from the stored fact (groups a correction emptied disappear, and so do all
    rows of a month in which no trip counts any more)."""
    fact = tables.read_current(spark, warehouse.fact, [{"pickup_month": m} for m in month_starts])
    if fact is None:
        return
    fact = fact.select(*FACT_COLUMNS)
    for build, path in ((reports.monthly_summary, warehouse.monthly_summary),
                        (reports.borough_report, warehouse.borough_report)):
        rows, staged = tables.stage(spark, build(fact), "report-months")
        try:
            tables.replace_partitions(rows, path, "report_month")
            left = {str(r[0]) for r in rows.select("report_month").distinct().collect()}
            for month in set(month_starts) - left:
                if path_exists(spark, tables.partition_folder(path, {"report_month": month})):
                    tables.empty_partition(spark, path, {"report_month": month})
        finally:
            remove_own_folder(spark, staged)


def airport_report_view(spark: SparkSession, warehouse: Warehouse,
                        name: str = "airport_fee") -> DataFrame:
    """The airport report, served as a view over the whole stored fact."""
    return tables.publish_view(reports.airport_report(read_fact(spark, warehouse)), name)


MONTHLY_RUN_STEPS = ("ingest", "register", "fact", "monthly_summary", "borough_report", "airport_report")


def monthly_run(spark: SparkSession, landing: Landing, warehouse: Warehouse, year: int, month: int,
                services=("yellow", "green"), steps=MONTHLY_RUN_STEPS, raw_paths: dict | None = None) -> dict:
    """The scheduled monthly job, as named, idempotent steps.

    ingest each service's file for the month (a missing file is empty input)
    -> register silver tables -> upsert the month into the fact -> refresh
    the monthly summary and the borough report -> serve the airport report.
    ``steps`` runs a prefix or subset (an operator resuming by hand); running
    all steps again after a stop yields the uninterrupted result. Tables that
    ``publish`` has put into the catalog show the new month as well.
    ``raw_paths`` names other datasets of a service than the landing folder's.
    """
    done, raw_paths = {}, raw_paths or {}
    if "ingest" in steps:
        done["ingest"] = {s: ingest.ingest_month(spark, raw_paths.get(s, landing.raw_path(s)), warehouse, s, year, month)
                          for s in services}
    if "register" in steps:
        done["register"] = ingest.register_silver(spark, warehouse, SERVICES)
    if "fact" in steps:
        # Stage from the registered tables when this run registered them.
        done["fact"] = update_fact_months(spark, landing, warehouse, [(year, month)], tuple(SERVICES),
                                          catalog=done.get("register"))
    if "monthly_summary" in steps:
        refresh_monthly_summary(spark, warehouse, month)
        done["monthly_summary"] = True
    if "borough_report" in steps:
        refresh_borough_report(spark, warehouse, also_from=f"{year:04d}-{month:02d}-01")
        done["borough_report"] = True
    if "airport_report" in steps:
        airport_report_view(spark, warehouse)
        done["airport_report"] = True
    show_new_partitions(spark, warehouse)
    return done


def purge_withdrawn(spark: SparkSession, warehouse: Warehouse, months: dict, run: str | None = None) -> int:
    """Remove trips that the files now valid no longer contain; the number of trips removed.

    ``months`` maps each corrected service to its (year, month) pairs, whose
    corrected files are in silver by now. A stored trip of theirs is withdrawn
    when no staged silver row of its service and month has its key. Other
    services' trips stay, and so do months that silver does not hold. Removed
    trips are logged, then both reports are rewritten for all named months, so
    a purge that stopped is finished by running it again.
    """
    valid, named, specs = [], F.lit(False), set()
    for service, pairs in months.items():
        held = [(y, m) for y, m in pairs if tables.read_current(spark, warehouse.silver(service), [{"year": y, "month": m}])]
        if held:
            silver = tables.read_partitions(spark, warehouse.silver(service), [{"year": y, "month": m} for y, m in held])
            valid.append(model.with_trip_id(staged_union({service: silver}, SERVICES)).select("trip_id"))
            starts = [f"{y:04d}-{m:02d}-01" for y, m in held]
            named |= (F.col("taxi_type") == service) & F.col("pickup_month").cast("string").isin(starts)
            specs |= set(starts)
    fact = tables.read_current(spark, warehouse.fact, [{"pickup_month": s} for s in sorted(specs)])
    if fact is None:
        return 0
    withdrawn, staged = tables.stage(spark, fact.where(named).join(
        reduce(DataFrame.unionAll, valid), "trip_id", "left_anti"), "withdrawn")
    try:
        gone = {str(r[0]): r[1] for r in withdrawn.groupBy("pickup_month").count().collect()}
        if gone:
            log_changes(withdrawn.select(*TRIP_KEY_REPORT_ORDER, F.lit("withdrawn").alias("change"), F.col(
                "total_amount").alias("old_total_amount"), F.lit(None).cast("double").alias("new_total_amount")), warehouse, run)
            stored = tables.read_partitions(spark, warehouse.fact, [{"pickup_month": m} for m in sorted(gone)])
            emptied = [str(r[0]) for r in stored.groupBy("pickup_month").count().collect() if r[1] == gone[str(r[0])]]
            tables.replace_partitions(stored.join(withdrawn.select("trip_id"), "trip_id", "left_anti"), warehouse.fact, "pickup_month")
            for month in emptied:
                tables.empty_partition(spark, warehouse.fact, {"pickup_month": month})
        replace_report_months(spark, warehouse, sorted(specs))
        return sum(gone.values())
    finally:
        remove_own_folder(spark, staged)


#: Catalog names of the relations that ``publish`` offers to readers.
FACT_TABLE, SUMMARY_TABLE, BOROUGH_TABLE = "fct_taxi_trips", "rpt_monthly_summary", "borough"
AIRPORT_VIEW, ZONE_VIEW = "airport_fee", "dim_zone"


def _published(warehouse: Warehouse) -> dict:
    return {FACT_TABLE: warehouse.fact, SUMMARY_TABLE: warehouse.monthly_summary, BOROUGH_TABLE: warehouse.borough_report}


def publish(spark: SparkSession, landing: Landing, warehouse: Warehouse) -> list[str]:
    """Offer the fact, the zone dimension and the three reports under fixed names in the catalog.

    The fact and the stored reports are tables over their folders; the airport
    report and the zone dimension are views, computed from the stored data
    whenever they are read. Publishing again replaces the definitions only.
    Returns the qualified names.
    """
    for name, path in _published(warehouse).items():
        tables.register_external_table(spark, warehouse.database, name, path, warehouse.catalog_location)
    db = f"`{warehouse.database}`"
    spark.sql(f"CREATE OR REPLACE VIEW {db}.{AIRPORT_VIEW} AS {reports.airport_report_sql(f'{db}.{FACT_TABLE}')}")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.{ZONE_VIEW} AS SELECT CAST(locationid AS BIGINT) AS location_id, borough, zone, "
              f"service_zone FROM parquet.`{landing.path('taxi_zones')}`")
    return [f"{warehouse.database}.{n}" for n in (*_published(warehouse), AIRPORT_VIEW, ZONE_VIEW)]


def show_new_partitions(spark: SparkSession, warehouse: Warehouse) -> None:
    """Let published tables show months that were stored since they were published."""
    for name in _published(warehouse):
        if spark.catalog.tableExists(f"{warehouse.database}.{name}"):
            spark.catalog.recoverPartitions(f"{warehouse.database}.{name}")
            spark.catalog.refreshTable(f"{warehouse.database}.{name}")


CHANGE_LOG_COLUMNS = (*TRIP_KEY_REPORT_ORDER, "change", "old_total_amount", "new_total_amount")


def fact_changes(before: DataFrame, batch: DataFrame) -> DataFrame:
    """What merging ``batch`` into a fact slice ``before`` changes.

    ``updated``: the id is in both and some fact column differs (NULL equal to
    NULL); ``inserted``: only in the batch; ``stale``: only in the slice, so
    the merge keeps it although the new delivery no longer has it.
    """
    cols = [c for c in FACT_COLUMNS if c != "trip_id"]
    b = before.select("trip_id", F.struct(*cols).alias("old"))
    n = batch.select("trip_id", F.struct(*cols).alias("new"))
    j = b.join(n, "trip_id", "full")
    change = (F.when(F.col("old").isNull(), F.lit("inserted"))
              .when(F.col("new").isNull(), F.lit("stale"))
              .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("updated")))
    side = F.coalesce(F.col("new"), F.col("old"))
    old_total = F.col("old.total_amount")
    new_total = F.when(F.col("new").isNull(), old_total).otherwise(F.col("new.total_amount"))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*[side[k].alias(k) for k in TRIP_KEY_REPORT_ORDER], "change",
                    old_total.alias("old_total_amount"), new_total.alias("new_total_amount")))


def log_changes(changes: DataFrame, warehouse: Warehouse, run: str | None = None) -> None:
    """Add changes of the fact to the log, under ``run`` (a new id by default), so that no later run replaces them."""
    tables.write_month_partition(changes.withColumns({
        "run": F.lit(run or f"run-{uuid.uuid4().hex}"), "pickup_month": X.month_start("pickup_datetime")}),
        warehouse.change_log, ("run", "pickup_month"))


def backfill(spark: SparkSession, landing: Landing, warehouse: Warehouse, raw_path: str,
             service: str, months) -> dict:
    """Reprocess one service for the given (year, month) pairs from the corrected files at ``raw_path``."""
    return backfill_services(spark, landing, warehouse, {service: (raw_path, months)})


def backfill_services(spark: SparkSession, landing: Landing, warehouse: Warehouse,
                      corrections: dict, run: str | None = None) -> dict:
    """Reprocess services from corrected files: ``corrections`` maps each
    service to the files' path and the (year, month) pairs to take from them.

    Replaces those silver partitions, logs what will change in the fact,
    upserts the months into the fact (other services' rows and trips the
    correction dropped stay), then rewrites the touched months of both reports
    from the stored fact. Months, services and partitions not named stay
    untouched. The log is written before the fact changes, under ``run`` (a new
    id by default), so no later run replaces it.
    """
    unions, named = [], F.lit(False)
    for service, (raw_path, months) in corrections.items():
        for y, m in months:
            ingest.ingest_month(spark, raw_path, warehouse, service, y, m)
        union = silver_batch(spark, warehouse, (service,), months)
        if union is not None:
            unions.append(union)
        starts = [f"{y:04d}-{m:02d}-01" for y, m in months]
        named |= (F.col("taxi_type") == service) & F.col("pickup_month").cast("string").isin(starts)
    ingest.register_silver(spark, warehouse, SERVICES)
    if not unions:
        return {"batch_rows": 0, "kept_rows": 0}
    month_starts = sorted({f"{y:04d}-{m:02d}-01" for _, months in corrections.values() for y, m in months})
    batch, batch_path = tables.stage(spark, fact_rows(union_services(*unions), landing), "backfill-batch")
    try:
        before = tables.read_current(spark, warehouse.fact, [{"pickup_month": m} for m in month_starts])
        before = (batch.limit(0) if before is None else before).select(*FACT_COLUMNS).where(named)
        log_changes(fact_changes(before, batch), warehouse, run)
        result = tables.upsert(spark, warehouse.fact, batch, ["trip_id"], "pickup_month", stage_batch=False)
    finally:
        remove_own_folder(spark, batch_path)
    replace_report_months(spark, warehouse, month_starts)
    return result


def read_change_log(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return tables.read_table(spark, warehouse.change_log).select(*CHANGE_LOG_COLUMNS)
