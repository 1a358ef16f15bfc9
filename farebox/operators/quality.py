"""Data-quality views: file profiles, strays, repeated trips, implausible rows.

Profiles first collapse identical rows into one row with a multiplicity
(Spark combines them map-side), then sum flags weighted by multiplicity per
file, so exact copies cost nothing extra and no file's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import expressions as X
from farebox.functions.services import TRIP_KEY_REPORT_ORDER, UNION_COLUMNS
from farebox.sources.lookups import bounded_broadcast
from farebox.sources.raw import SOURCE_FILE, canonicalize, in_file_window


def _zone_ids(zones: DataFrame, name: str) -> DataFrame:
    return bounded_broadcast(zones.select(F.col("locationid").cast("bigint").alias(name)).distinct())


def data_quality_by_file(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """One profile row per raw file: rows kept and lost at ingest, exact
    repeats and suspicious values. Works on any service's raw layout."""
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_mult"))
    rows = canonicalize(distinct)
    pu = F.col("pickup_location_id").cast("bigint")
    do = F.col("dropoff_location_id").cast("bigint")
    rows = (rows.join(_zone_ids(zones, "_pz"), pu == F.col("_pz"), "left")
            .join(_zone_ids(zones, "_dz"), do == F.col("_dz"), "left"))
    inside = F.coalesce(in_file_window("pickup_datetime"), F.lit(False))
    unmatched = ((pu.isNotNull() & F.col("_pz").isNull())
                 | (do.isNotNull() & F.col("_dz").isNull()))

    def weighted(cond):
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("_mult")).otherwise(0)).cast("bigint")

    out = rows.groupBy(SOURCE_FILE).agg(
        F.sum("_mult").cast("bigint").alias("raw_rows"),
        weighted(inside).alias("in_window_rows"),
        weighted(~inside).alias("outside_window_rows"),
        weighted(inside & F.col("vendor_id").isNull()).alias("null_vendor_rows"),
        (F.sum("_mult") - F.count(F.lit(1))).cast("bigint").alias("exact_repeat_rows"),
        weighted(F.col("total_amount") < 0).alias("negative_total_rows"),
        weighted(F.col("dropoff_datetime") < F.col("pickup_datetime")).alias("dropoff_before_pickup_rows"),
        weighted(F.col("dropoff_datetime").isNull()).alias("null_dropoff_rows"),
        weighted(unmatched).alias("unmatched_zone_rows"))
    return out


def stray_rows_by_file(raw: DataFrame) -> DataFrame:
    """Per raw file and actual pickup month, the rows sent in the wrong file.

    ``late`` is true when the pickup month precedes the file month, false
    when it follows, NULL for NULL pickups.
    """
    rows = canonicalize(raw).where(~F.coalesce(in_file_window("pickup_datetime"), F.lit(False)))
    pickup_month = X.month_start("pickup_datetime")
    counts = (rows.groupBy(SOURCE_FILE, pickup_month.alias("pickup_month"))
              .agg(F.count(F.lit(1)).alias("rows")))
    fy, fm = X.file_month_parts(SOURCE_FILE)
    file_month = F.make_date(fy, fm, F.lit(1))
    return counts.select(SOURCE_FILE, "pickup_month", "rows",
                         (F.col("pickup_month") < file_month).alias("late"))


def duplicate_trip_groups(union_rows: DataFrame) -> DataFrame:
    """Trip keys held by two or more union rows, with how many distinct
    versions they have (NULL equal to NULL) and their earliest drop-off."""
    versions = union_rows.groupBy(*UNION_COLUMNS).agg(F.count(F.lit(1)).alias("_mult"))
    per_key = versions.groupBy(*TRIP_KEY_REPORT_ORDER).agg(
        F.sum("_mult").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.min("dropoff_datetime").alias("earliest_dropoff"),
        F.max(F.col("dropoff_datetime").isNull()).alias("has_null_dropoff"))
    return per_key.where(F.col("rows") >= 2)


def unmatched_location_ids(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids used by trips that have no zone row, with trips at each end."""
    pick = (fact.groupBy(F.col("pickup_location_id").alias("location_id"))
            .agg(F.count(F.lit(1)).alias("pickup_trips")))
    drop = (fact.groupBy(F.col("dropoff_location_id").alias("location_id"))
            .agg(F.count(F.lit(1)).alias("dropoff_trips")))
    used = pick.join(drop, "location_id", "full").where(F.col("location_id").isNotNull())
    known = _zone_ids(zones, "location_id")
    return used.join(known, "location_id", "left_anti").select(
        "location_id",
        F.coalesce("pickup_trips", F.lit(0)).cast("bigint").alias("pickup_trips"),
        F.coalesce("dropoff_trips", F.lit(0)).cast("bigint").alias("dropoff_trips"))


# Rule names of implausible_trips, in the alphabetical order they are listed.
IMPLAUSIBLE_RULES = ("negative_duration", "negative_total", "no_dropoff", "over_max_hours",
                     "over_max_speed", "zero_distance")


def implausible_trips(fact: DataFrame, max_hours: float = 24.0, max_mph: float = 100.0) -> DataFrame:
    """Trips breaking at least one plausibility rule, with the rules they break.

    NULL inputs break no rule except a missing drop-off.
    """
    micros = F.timestamp_diff("MICROSECOND", "pickup_datetime", "dropoff_datetime")
    hours = micros / F.lit(3_600_000_000.0)
    dist = F.col("trip_distance")
    rules = {
        "negative_duration": F.col("dropoff_datetime") < F.col("pickup_datetime"),
        "negative_total": F.col("total_amount") < 0,
        "no_dropoff": F.col("dropoff_datetime").isNull(),
        "over_max_hours": hours > F.lit(max_hours),
        "over_max_speed": (micros > 0) & (dist / hours > F.lit(max_mph)),
        "zero_distance": (dist == 0) & (micros > 60_000_000),
    }
    flags = F.array(*[F.when(F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in IMPLAUSIBLE_RULES])
    reasons = F.filter(flags, lambda x: x.isNotNull())
    return (fact.select(*TRIP_KEY_REPORT_ORDER, reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def row_flow_by_month(raw_by_service: dict, fact: DataFrame) -> DataFrame:
    """Per service and file month, how many rows each step keeps: delivered,
    inside the file's month, with a known vendor (staged), and trips left in
    the fact after deduplication."""
    parts = []
    for service, raw in raw_by_service.items():
        rows = canonicalize(raw)
        fy, fm = X.file_month_parts(SOURCE_FILE)
        inside = F.coalesce(in_file_window("pickup_datetime"), F.lit(False))
        parts.append(rows.groupBy(F.lit(service).alias("taxi_type"), fy.alias("year"), fm.alias("month"))
                     .agg(F.count(F.lit(1)).alias("raw_rows"),
                          F.count(F.when(inside, F.lit(1))).alias("in_window_rows"),
                          F.count(F.when(inside & F.col("vendor_id").isNotNull(), F.lit(1)))
                          .alias("staged_rows")))
    delivered = parts[0]
    for p in parts[1:]:
        delivered = delivered.unionByName(p)
    kept = (fact.groupBy("taxi_type", F.year("pickup_month").alias("year"),
                         F.month("pickup_month").alias("month"))
            .agg(F.count(F.lit(1)).alias("fact_rows")))
    j = delivered.join(kept, ["taxi_type", "year", "month"], "full")
    zero = F.lit(0).cast("bigint")
    return j.select("taxi_type", "year", "month",
                    *[F.coalesce(c, zero).cast("bigint").alias(c)
                      for c in ("raw_rows", "in_window_rows", "staged_rows", "fact_rows")],
                    (F.coalesce("staged_rows", zero) - F.coalesce("fact_rows", zero)).cast("bigint")
                    .alias("repeats_removed"))
