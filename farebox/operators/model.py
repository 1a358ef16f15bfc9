"""The trip model: payment labels, deduplication, surrogate ids, zone labels.

The only shuffle is the deduplication. It keeps one row per trip key with a
``row_number() == 1`` filter, which Spark plans as a partial top-1 on each map
task before the exchange and a final top-1 after it, so a key repeated many
times is cut down before it is shuffled. The lookups are small and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import expressions as X
from farebox.functions.services import (
    FACT_COLUMNS,
    TRIP_KEY,
    UNIFIED_COLUMNS,
    UNION_COLUMNS,
)
from farebox.sources.lookups import bounded_broadcast

#: Parts of a month that are deduplicated and written on their own, so that many tasks can share a month.
MONTH_PARTS = 64


def enrich_payment(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Default a missing payment code to 5, then label every code.

    Codes absent from the lookup keep their number and read ``Unknown``.
    """
    lookup = bounded_broadcast(payments.select(
        F.col("payment_type").cast("bigint").alias("payment_type"),
        F.col("description").alias("payment_type_description")))
    defaulted = trips.withColumn(
        "payment_type", X.null_default("payment_type", X.UNKNOWN_PAYMENT).cast("bigint"))
    labelled = defaulted.join(lookup, "payment_type", "left")
    cols = [c for c in trips.columns if c != "payment_type_description"]
    return labelled.select(
        *cols,
        X.null_default("payment_type_description", "Unknown").alias("payment_type_description"))


def dedup_order(columns) -> list:
    """Order that picks the surviving row of a trip key: earliest drop-off
    (NULL first), then every other union column ascending, NULL first, then
    any carried extra column, so the survivor never depends on row order."""
    rest = [c for c in UNION_COLUMNS if c != "dropoff_datetime" and c in columns]
    rest += [c for c in columns if c not in UNION_COLUMNS and c != "payment_type_description"]
    return [F.col("dropoff_datetime").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]


def dedup_trips(trips: DataFrame, key=TRIP_KEY) -> DataFrame:
    """Keep one row per trip key: the earliest drop-off, then a fixed tie-break.

    The choice depends only on the rows' values, never on their order. The
    key fixes the pickup month, which is named too, so that Spark can push a
    filter on months below the deduplication.
    """
    month = [c for c in ("pickup_month",) if c in trips.columns]
    w = Window.partitionBy(*key, *month).orderBy(*dedup_order([c for c in trips.columns if c not in key]))
    return (trips.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def with_trip_id(trips: DataFrame) -> DataFrame:
    """Add ``trip_id``: 32 hex characters derived from the four key fields."""
    return trips.withColumn("trip_id", X.surrogate_key(*TRIP_KEY))


def assign_trip_ids(trips: DataFrame) -> DataFrame:
    """One row per distinct trip key, with its surrogate id."""
    keys = trips.select(*TRIP_KEY).distinct()
    return with_trip_id(keys).select("taxi_type", "vendor_id", "pickup_datetime",
                                      "pickup_location_id", "trip_id")


def unified_trips(union_rows: DataFrame, payments: DataFrame, by_month: bool = False) -> DataFrame:
    """Keyed, payment-labelled, deduplicated trips of every service in the union.

    ``by_month`` shuffles the trips by parts of a month, to write them by
    month. All rows of a trip key are in one part, so the deduplication needs
    no shuffle of its own. Ids and zone names, which would more than double
    what is shuffled, come later.
    """
    labelled = enrich_payment(union_rows, payments)
    extra = [c for c in union_rows.columns if c not in UNIFIED_COLUMNS]
    if by_month:
        part = F.pmod(F.xxhash64(*TRIP_KEY), F.lit(MONTH_PARTS))
        parts = labelled.withColumn("_part", part).hint("rebalance", "pickup_month", "_part")
        trips = dedup_trips(parts, (*TRIP_KEY, "_part"))
    else:
        trips = dedup_trips(labelled)
    return with_trip_id(trips).select(*UNIFIED_COLUMNS, *extra)


def enrich_zone(trips: DataFrame, dim: DataFrame, location_col: str, prefix: str) -> DataFrame:
    """Add ``{prefix}_borough`` and ``{prefix}_zone`` looked up by ``location_col``.

    Unmatched ids give NULL; the row count is unchanged (ids are unique in the
    dimension).
    """
    lookup = bounded_broadcast(dim.select(
        F.col("location_id").alias(f"_{prefix}_loc"),
        F.col("borough").alias(f"{prefix}_borough"),
        F.col("zone").alias(f"{prefix}_zone")))
    joined = trips.join(lookup, F.col(location_col) == F.col(f"_{prefix}_loc"), "left")
    return joined.drop(f"_{prefix}_loc")


def enrich_pickup_zone(trips: DataFrame, dim: DataFrame) -> DataFrame:
    return enrich_zone(trips, dim, "pickup_location_id", "pickup")


def enrich_dropoff_zone(trips: DataFrame, dim: DataFrame) -> DataFrame:
    return enrich_zone(trips, dim, "dropoff_location_id", "dropoff")


def trip_fact(unified: DataFrame, dim: DataFrame) -> DataFrame:
    """Unified trips labelled with pickup and drop-off zones, in fact column order.

    Extra batch columns (a fee added in a newer file layout) follow the fact
    columns.
    """
    labelled = enrich_dropoff_zone(enrich_pickup_zone(unified, dim), dim)
    extra = [c for c in unified.columns if c not in FACT_COLUMNS]
    return labelled.select(*FACT_COLUMNS, *extra)


def filter_target_month(trips: DataFrame, month: int) -> DataFrame:
    """Trips whose pickup month number equals ``month``, in any year."""
    return trips.where(X.month_number("pickup_datetime") == month)
