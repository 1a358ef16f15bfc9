"""Trips that could have shared a taxi."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ("taxi_type", "pickup_month", "pickup_location_id", "dropoff_location_id")


def shareable_trips(trips: DataFrame, within_seconds: int = 300, party: tuple[int, ...] = (1, 2)) -> DataFrame:
    """How many pairs of trips could have shared a taxi, for each route and month.

    Two trips of one route, service and month can share when their pickups
    are at most ``within_seconds`` apart; each shares with one other at most.
    Put in order of pickup, trips fall into chains whose neighbours are that
    close, and a chain of n trips allows n / 2 pairs, rounded down: each with
    the next. No more are possible, since trips of different chains cannot share.

    Pickups are first counted by moment, so a busy route's window holds no
    more rows than its month has seconds.
    """
    alone = trips.where(F.col("passenger_count").isin(*party) & F.col("pickup_location_id").isNotNull()
                        & F.col("dropoff_location_id").isNotNull())
    moments = alone.groupBy(*ROUTE, "pickup_datetime").agg(F.count("*").alias("n"))
    in_order = Window.partitionBy(*ROUTE).orderBy("pickup_datetime")
    before = F.lag("pickup_datetime").over(in_order)
    apart = F.coalesce(F.timestamp_diff("MICROSECOND", before, F.col("pickup_datetime")) > within_seconds * 1_000_000, F.lit(True))
    chains = (moments.withColumn("begins", apart.cast("long"))
              .withColumn("chain", F.sum("begins").over(in_order))
              .groupBy(*ROUTE, "chain").agg(F.sum("n").alias("n")))
    return chains.groupBy(*ROUTE).agg(F.sum("n").alias("trips"), F.sum(F.expr("n div 2")).alias("shared_pairs"))
