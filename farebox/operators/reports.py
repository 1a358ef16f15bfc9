"""The three reports over the trip fact, and the filters they start from.

Each report is one grouped aggregate: Spark computes partial aggregates on
every map task and shuffles only one row per group and task, so a hot month
or borough costs no more than a cold one. Nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import expressions as X

MONTHLY_SUMMARY_KEYS = ("report_month", "taxi_type")
BOROUGH_REPORT_KEYS = ("report_month", "pickup_borough", "trip_category")
AIRPORT_REPORT_KEYS = ("pickup_month", "dropoff_zone")


def exclude_disputed_voided(fact: DataFrame) -> DataFrame:
    """Drop disputed (4) and voided (6) trips; NULL and unlisted codes stay."""
    code = F.col("payment_type")
    return fact.where(code.isNull() | ~code.isin(*X.DISPUTED_OR_VOIDED))


def filter_airport_trips(fact: DataFrame) -> DataFrame:
    """Keep trips with a positive airport fee; NULL, NaN, zero and negative drop."""
    return fact.where(X.positive_fee("airport_fee"))


def filter_high_water_mark(fact: DataFrame, report: DataFrame,
                           month_col: str = "report_month") -> DataFrame:
    """Fact rows from the report's latest month onward.

    The latest month is an uncorrelated scalar subquery, so it is evaluated
    once and prunes the fact's ``pickup_month`` partitions. The same bound on
    the pickup time reaches the raw scan of a fact that is not stored, below
    its deduplication.
    """
    latest = report.select(F.max(month_col)).scalar()
    return fact.where((F.col("pickup_month") >= latest) & (F.col("pickup_datetime") >= latest.cast("timestamp_ntz")))


def filter_pickup_months(fact: DataFrame, months) -> DataFrame:
    """Fact rows of the given pickup months (a partition filter on stored facts)."""
    return fact.where(F.col("pickup_month").isin(*months))


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Revenue, pass-through costs, volume and efficiency per month and service."""
    rows = exclude_disputed_voided(fact)
    return (rows.groupBy(F.col("pickup_month").alias("report_month"), "taxi_type")
            .agg(F.sum("total_amount").alias("total_monthly_revenue"),
                 F.sum("fare_amount").alias("net_fare"),
                 F.sum("tolls_amount").alias("total_tolls_amount"),
                 F.sum("mta_tax").alias("total_mta_tax"),
                 F.sum("airport_fee").alias("total_airport_fee"),
                 F.count(F.lit(1)).alias("total_trips"),
                 F.avg(X.duration_fractional_minutes("pickup_datetime", "dropoff_datetime"))
                 .alias("avg_trip_duration_minutes"),
                 F.avg("trip_distance").alias("avg_trip_distance"),
                 X.ratio_of_sums(F.sum("total_amount"), F.count(F.lit(1)))
                 .alias("avg_revenue_per_trip")))


def borough_report(fact: DataFrame) -> DataFrame:
    """Demand, fares, durations, card tips and airport revenue per month,
    pickup borough and trip category."""
    rows = exclude_disputed_voided(fact).withColumn("trip_category", X.trip_category("airport_fee"))
    card = X.is_card("payment_type")
    airport = X.positive_fee("airport_fee")
    return (rows.groupBy(F.col("pickup_month").alias("report_month"),
                         "pickup_borough", "trip_category")
            .agg(F.count(F.lit(1)).alias("pickup_count"),
                 F.avg("fare_amount").alias("avg_fare_per_trip"),
                 F.avg("total_amount").alias("avg_total_per_trip"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.avg(X.duration_whole_minutes("pickup_datetime", "dropoff_datetime"))
                 .alias("avg_duration_min"),
                 X.conditional_avg(card, "creditcard_tip_amount").alias("avg_credit_tip"),
                 X.ratio_of_sums(F.sum(F.when(card, F.col("creditcard_tip_amount"))),
                                 F.sum(F.when(card, F.col("fare_amount")))).alias("tip_rate"),
                 X.conditional_sum(airport, "total_amount").alias("total_airport_revenue"),
                 X.conditional_count(airport).cast("bigint").alias("airport_pickup_count")))


def airport_report(fact: DataFrame) -> DataFrame:
    """Revenue, trips, tips and distance of airport-fee trips per month and
    drop-off zone name (ids sharing a name merge); every payment type counts."""
    rows = filter_airport_trips(fact)
    return (rows.groupBy("pickup_month", "dropoff_zone")
            .agg(F.sum("total_amount").alias("airport_total_amount"),
                 F.sum("fare_amount").alias("airport_net_fare"),
                 F.count(F.lit(1)).alias("airport_trips"),
                 F.avg("creditcard_tip_amount").alias("avg_tips"),
                 F.avg("trip_distance").alias("avg_distance")))


def airport_report_sql(fact: str) -> str:
    """``airport_report`` over a catalog table, as the text that a lasting view needs."""
    return f"""SELECT pickup_month, dropoff_zone, sum(total_amount) AS airport_total_amount,
       sum(fare_amount) AS airport_net_fare, count(1) AS airport_trips,
       avg(creditcard_tip_amount) AS avg_tips, avg(trip_distance) AS avg_distance
FROM {fact} WHERE airport_fee > 0 AND NOT isnan(airport_fee) GROUP BY pickup_month, dropoff_zone"""
