"""Analytical views over the trip fact and the stored reports.

Every function is a grouped aggregate, sometimes followed by a window over
the (small) aggregated rows. Windows never run over trip rows directly:
top-k, shares, running totals and rolling sums all work on counts that
Spark has already reduced map-side, so a hot zone or month cannot pile its
raw rows into one task. Exact percentiles use a histogram of distinct values
per group for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import expressions as X


def _trips() -> Column:
    return F.count(F.lit(1)).alias("trips")


def daily_trips_by_service(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup calendar day (as recorded) and service."""
    return (fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "taxi_type")
            .agg(_trips(), F.sum("total_amount").alias("revenue")))


def hourly_demand_by_zone(fact: DataFrame) -> DataFrame:
    """Pickups per month, zone id and wall-clock hour of day."""
    return (fact.groupBy("pickup_month", "pickup_location_id",
                         F.hour("pickup_datetime").alias("pickup_hour"))
            .agg(_trips()))


def iso_weekday(ts: str | Column) -> Column:
    """Day of week, 1 for Monday to 7 for Sunday."""
    return (F.weekday(X.col(ts)) + 1).cast("int")


def weekday_hour_profile(fact: DataFrame) -> DataFrame:
    """Volume and mean duration by service, ISO weekday and hour over all history."""
    return (fact.groupBy("taxi_type", iso_weekday("pickup_datetime").alias("weekday"),
                         F.hour("pickup_datetime").alias("pickup_hour"))
            .agg(_trips(),
                 F.avg(X.duration_fractional_minutes("pickup_datetime", "dropoff_datetime"))
                 .alias("avg_duration_minutes")))


def borough_od_matrix(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per month between pickup and drop-off boroughs."""
    return (fact.groupBy("pickup_month", "pickup_borough", "dropoff_borough")
            .agg(_trips(), F.sum("total_amount").alias("revenue"),
                 F.avg("trip_distance").alias("avg_distance")))


def route_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_month", "pickup_location_id", "dropoff_location_id").agg(_trips())


def top_routes_by_month(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest zone pairs per month; ties to the smaller ids."""
    w = Window.partitionBy("pickup_month").orderBy(
        F.col("trips").desc(), F.col("pickup_location_id").asc_nulls_first(),
        F.col("dropoff_location_id").asc_nulls_first())
    ranked = route_counts(fact).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "pickup_month", "rank", "pickup_location_id", "dropoff_location_id", "trips")


def payment_mix_by_month(fact: DataFrame) -> DataFrame:
    """Trips, share and revenue per month, service and payment type."""
    grouped = (fact.groupBy("pickup_month", "taxi_type", "payment_type", "payment_type_description")
               .agg(_trips(), F.sum("total_amount").alias("revenue")))
    total = F.sum("trips").over(Window.partitionBy("pickup_month", "taxi_type"))
    return grouped.select("pickup_month", "taxi_type", "payment_type", "payment_type_description",
                          "trips", X.safe_divide(F.col("trips"), total).alias("share"), "revenue")


def vendor_monthly_summary(fact: DataFrame) -> DataFrame:
    """Volume, revenue, distance and store-and-forward share per month, service and vendor."""
    flagged_y = F.count(F.when(F.col("store_and_fwd_flag") == "Y", F.lit(1)))
    return (fact.groupBy("pickup_month", "taxi_type", "vendor_id")
            .agg(_trips(), F.sum("total_amount").alias("revenue"),
                 F.avg("trip_distance").alias("avg_distance"),
                 X.safe_divide(flagged_y, F.count("store_and_fwd_flag")).alias("store_and_fwd_share")))


def approx_distinct_routes_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and a HyperLogLog++ estimate of distinct zone pairs per month and service."""
    route = F.struct("pickup_location_id", "dropoff_location_id")
    return (fact.groupBy("pickup_month", "taxi_type")
            .agg(_trips(), F.approx_count_distinct(route, rsd).alias("distinct_routes")))


def durations_with_dropoff(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("dropoff_datetime").isNotNull())


def approx_duration_quantiles_by_borough(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate duration quartiles and 90th percentile (minutes) per month and borough."""
    minutes = X.duration_fractional_minutes("pickup_datetime", "dropoff_datetime")
    q = F.percentile_approx(minutes, [0.25, 0.5, 0.75, 0.9], accuracy)
    out = (durations_with_dropoff(fact).groupBy("pickup_month", "pickup_borough")
           .agg(_trips(), q.alias("_q")))
    return out.select("pickup_month", "pickup_borough", "trips",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(
                          ["p25_minutes", "p50_minutes", "p75_minutes", "p90_minutes"])])


def approx_top_pickup_zones(fact: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Pickup zones holding at least ``min_share`` of their month's trips.

    Counts are exact (a grouped count per zone is already tiny); the month
    total comes from a window over those counts.
    """
    counts = fact.groupBy("pickup_month", "pickup_location_id").agg(_trips())
    total = F.sum("trips").over(Window.partitionBy("pickup_month"))
    return (counts.withColumn("_total", total)
            .where(F.col("trips") >= F.lit(min_share) * F.col("_total"))
            .select("pickup_month", "pickup_location_id", "trips"))


def exact_percentiles(df: DataFrame, group_cols, value: Column, ps, names) -> DataFrame:
    """Exact percentiles with linear interpolation at position ``1 + p (n - 1)``.

    Rows are first reduced to a histogram of distinct values per group (a
    map-side-combined count), and ranks are found with a running sum over
    that histogram, so no group's raw rows are ever gathered in one place.
    """
    hist = (df.select(*group_cols, value.alias("_v")).where(F.col("_v").isNotNull())
            .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c")))
    by_group = Window.partitionBy(*group_cols)
    running = by_group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumns({"_cum": F.sum("_c").over(running), "_n": F.sum("_c").over(by_group)})

    def value_at(rank: Column) -> Column:
        return F.min(F.when((F.col("_cum") - F.col("_c") < rank) & (F.col("_cum") >= rank), F.col("_v")))

    aggs = [F.max("_n").alias("trips")]
    for p, name in zip(ps, names):
        pos = F.lit(1.0) + F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [value_at(lo).alias(f"_{name}_lo"), value_at(hi).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_frac")]
    out = hist.groupBy(*group_cols).agg(*aggs)
    return out.select(*group_cols, "trips", *[
        (F.col(f"_{n}_lo") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
        for n in names])


def duration_percentiles_by_borough(fact: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of duration (minutes) per month and borough."""
    seconds = X.elapsed_seconds("pickup_datetime", "dropoff_datetime")
    out = exact_percentiles(durations_with_dropoff(fact), ["pickup_month", "pickup_borough"],
                            seconds, [0.5, 0.9], ["p50_minutes", "p90_minutes"])
    return out.select("pickup_month", "pickup_borough", "trips",
                      (F.col("p50_minutes") / 60.0).alias("p50_minutes"),
                      (F.col("p90_minutes") / 60.0).alias("p90_minutes"))


def fare_per_mile_by_borough(fact: DataFrame) -> DataFrame:
    """Total fare over total distance per month and pickup borough (distance > 0)."""
    rows = fact.where((F.col("trip_distance") > 0) & F.col("fare_amount").isNotNull())
    return (rows.groupBy("pickup_month", "pickup_borough")
            .agg(_trips(), X.ratio_of_sums(F.sum("fare_amount"), F.sum("trip_distance"))
                 .alias("fare_per_mile")))


def rolling_7day_trips(fact: DataFrame, days: int = 7) -> DataFrame:
    """Per service and pickup day: that day's trips and the trips of the ``days``
    days ending on it (days without trips count 0)."""
    daily = (fact.groupBy("taxi_type", F.to_date("pickup_datetime").alias("pickup_date"))
             .agg(_trips()))
    day_number = F.datediff("pickup_date", F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("taxi_type").orderBy(day_number)
         .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select("taxi_type", "pickup_date", "trips",
                        F.sum("trips").over(w).alias("trips_7d"))


def reconcile_reports(summary: DataFrame, borough: DataFrame) -> DataFrame:
    """Per month, trips counted by the monthly summary and by the borough report."""
    s = summary.groupBy("report_month").agg(F.sum("total_trips").alias("summary_trips"))
    b = borough.groupBy("report_month").agg(F.sum("pickup_count").alias("borough_trips"))
    j = s.join(b, "report_month", "full")
    st = F.coalesce("summary_trips", F.lit(0)).cast("bigint")
    bt = F.coalesce("borough_trips", F.lit(0)).cast("bigint")
    return j.select("report_month", st.alias("summary_trips"), bt.alias("borough_trips"),
                    (st == bt).alias("matches"))


def service_share_by_month(summary: DataFrame) -> DataFrame:
    """Each month's yellow and green trip counts and green's share of trips and revenue."""
    def of(service, c):
        return F.coalesce(F.sum(F.when(F.col("taxi_type") == service, F.col(c))), F.lit(0))
    g = (summary.groupBy("report_month")
         .agg(of("yellow", "total_trips").cast("bigint").alias("yellow_count"),
              of("green", "total_trips").cast("bigint").alias("green_count"),
              of("yellow", "total_monthly_revenue").cast("double").alias("_yr"),
              of("green", "total_monthly_revenue").cast("double").alias("_gr")))
    return g.select("report_month", "yellow_count", "green_count",
                    X.safe_divide(F.col("green_count"), F.col("yellow_count") + F.col("green_count"))
                    .alias("green_trip_share"),
                    X.safe_divide(F.col("_gr"), F.col("_yr") + F.col("_gr")).alias("green_revenue_share"))


def revenue_month_over_month(summary: DataFrame) -> DataFrame:
    """Revenue per service and month beside the previous calendar month's."""
    cur = summary.select("taxi_type", "report_month", F.col("total_monthly_revenue").alias("revenue"))
    prev = summary.select("taxi_type", F.add_months("report_month", 1).alias("report_month"),
                          F.col("total_monthly_revenue").alias("prev_revenue"))
    j = cur.join(prev, ["taxi_type", "report_month"], "left")
    return j.select("taxi_type", "report_month", "revenue", "prev_revenue",
                    X.safe_divide(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
                    .alias("change_ratio"))


def revenue_year_to_date(summary: DataFrame) -> DataFrame:
    """Running revenue and trips per service, restarting each calendar year."""
    w = (Window.partitionBy("taxi_type", F.year("report_month")).orderBy("report_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return summary.select("taxi_type", "report_month",
                          F.sum("total_monthly_revenue").over(w).alias("ytd_revenue"),
                          F.sum("total_trips").over(w).cast("bigint").alias("ytd_trips"))


def trip_derived_fields(fact: DataFrame) -> DataFrame:
    """Per-trip calendar, duration and category fields used by the reports."""
    return fact.select(
        "taxi_type", "vendor_id", "pickup_datetime", "pickup_location_id",
        X.month_start("pickup_datetime").alias("pickup_month"),
        X.month_number("pickup_datetime").alias("month_number"),
        X.duration_whole_minutes("pickup_datetime", "dropoff_datetime").alias("duration_whole_minutes"),
        X.duration_fractional_minutes("pickup_datetime", "dropoff_datetime").alias("duration_minutes"),
        X.trip_category("airport_fee").alias("trip_category"))


def card_tip_rate_by_hour(fact: DataFrame) -> DataFrame:
    """Card trips per service and pickup hour: how many, how many tipped, the
    tip rate (tip total over fare total) and the mean tip."""
    card = fact.where(X.is_card("payment_type"))
    tip = F.col("creditcard_tip_amount")
    return (card.groupBy("taxi_type", F.hour("pickup_datetime").alias("pickup_hour"))
            .agg(_trips(), F.count(F.when(tip > 0, F.lit(1))).alias("tipped_trips"),
                 X.ratio_of_sums(F.sum(tip), F.sum("fare_amount")).alias("tip_rate"),
                 F.avg(tip).alias("avg_tip")))
