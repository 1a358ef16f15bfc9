"""Refunds, and trips under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.services import UNION_COLUMNS
from farebox.operators.model import with_trip_id

REFUND_KEY = ("taxi_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id")


def refunds(union_rows: DataFrame, unified: DataFrame) -> DataFrame:
    """Trips with at least one refund: charges, refunds and both sums, beside the amount that the fact counts.

    A positive total is a charge, a negative one a refund; NULL, NaN and zero
    are neither. Rows that are equal in every column count once. Refunds
    without a charge are listed, and ``fact_amount`` is that of the version
    the fact keeps, which may be the refund itself.
    """
    total = F.col("total_amount")
    charge, refund = (total > 0) & ~F.isnan(total), total < 0
    trips = (union_rows.select(*UNION_COLUMNS).where(charge | refund).distinct()
             .groupBy(*REFUND_KEY).agg(
                 F.count(F.when(charge, 1)).alias("charges"), F.count(F.when(refund, 1)).alias("refunds"),
                 F.coalesce(F.sum(F.when(charge, total)), F.lit(0.0)).alias("charged_amount"),
                 (-F.sum(F.when(refund, total))).alias("refunded_amount"))
             .where(F.col("refunds") > 0))
    counted = unified.select("trip_id", total.alias("fact_amount"))
    return with_trip_id(trips).join(counted, "trip_id", "left").drop("trip_id")


def peak_in_progress(trips: DataFrame, longest_hours: int = 24) -> DataFrame:
    """The most trips under way at one moment of each service's day, and the first such moment.

    A trip is under way from its pickup until just before its drop-off. Trips
    without a drop-off, with one that is not after the pickup, or of more than
    ``longest_hours`` (a day at most) are left out. A trip past midnight is
    carried into the next day as a start at its first moment, so every day is
    summed up on its own: no running total spans the whole history. Starts and
    ends are first counted for each moment, which bounds a day by its seconds.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    midnight = lambda t: t.cast("date").cast("timestamp_ntz")
    real = trips.where((dropoff > pickup) & (dropoff <= pickup + F.expr(f"INTERVAL {longest_hours} HOURS")))
    past_midnight = (midnight(dropoff) > pickup) & (midnight(dropoff) < dropoff)
    change = lambda at, n: F.struct(at.alias("at"), F.lit(n).alias("change"))
    # Nothing ends on a day's first moment: whoever gets out at midnight was not carried over.
    changes = F.array(change(pickup, 1), F.when(past_midnight, change(midnight(dropoff), 1)),
                      F.when(midnight(dropoff) < dropoff, change(dropoff, -1)))
    moments = (real.select("taxi_type", F.explode(changes).alias("c")).where("c IS NOT NULL")
               .groupBy("taxi_type", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
               .withColumn("day", F.col("at").cast("date")))
    so_far = Window.partitionBy("taxi_type", "day").orderBy("at")
    since = F.timestamp_diff("MICROSECOND", midnight(F.col("at")), F.col("at"))
    return (moments.withColumn("n", F.sum("change").over(so_far))
            .groupBy("taxi_type", "day").agg(F.max(F.struct("n", (-since).alias("before"), "at")).alias("peak"))
            .where(F.col("peak.n") > 0)
            .select("taxi_type", "day", F.col("peak.n").alias("peak_trips"), F.col("peak.at").alias("peak_at")))
