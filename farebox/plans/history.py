"""Every version of every trip, over successive deliveries.

The history has the fact's columns and two numbers: ``valid_from``, the
delivery that brought a version, and ``valid_to``, the one that changed or
withdrew it (NULL while it holds). It is partitioned by pickup month, so a
delivery rewrites only the months it corrects, and any report can be computed
from the fact as it was published at the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.services import FACT_COLUMNS
from farebox.sources import tables

HISTORY_COLUMNS = (*FACT_COLUMNS, "valid_from", "valid_to")


def record_delivery(spark: SparkSession, path: str, fact: DataFrame, delivery: int, months=None) -> int:
    """Bring the history at ``path`` up to ``fact`` as of ``delivery``; rows written.

    ``months`` (dates as text) names the pickup months that the delivery may
    have changed; ``fact`` is compared within them alone. Without it, all of the
    fact's months are, and those that it no longer has must be named. A version
    goes on when no column differs (NULL equals NULL, NaN equals NaN).
    Recording a delivery again changes nothing.
    """
    rows = fact.select(*FACT_COLUMNS)
    if months is None:
        months = [str(r[0]) for r in rows.select("pickup_month").distinct().collect()]
    else:
        rows = rows.where(F.col("pickup_month").cast("string").isin(*months))
    stored = tables.read_current(spark, path, [{"pickup_month": m} for m in months])
    fresh = rows.select(*FACT_COLUMNS, F.lit(delivery).alias("valid_from"), F.lit(None).cast("int").alias("valid_to"))
    if stored is None:
        return tables.replace_partitions(fresh, path, "pickup_month")
    # What this delivery had recorded before is taken back first, so that it can be recorded again.
    stored = stored.select(*HISTORY_COLUMNS).where(F.col("valid_from") < delivery).withColumn(
        "valid_to", F.when(F.col("valid_to") < delivery, F.col("valid_to")))
    closed, holding = stored.where("valid_to IS NOT NULL"), stored.where("valid_to IS NULL")
    old = holding.select("trip_id", F.struct(*HISTORY_COLUMNS).alias("old"))
    new = fresh.select("trip_id", F.struct(*HISTORY_COLUMNS).alias("new"))
    version = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in FACT_COLUMNS])
    goes_on = version("old").eqNullSafe(version("new"))
    ended = F.struct(*[F.col(f"old.{c}") for c in HISTORY_COLUMNS[:-1]], F.lit(delivery).alias("valid_to"))
    versions = F.when(goes_on, F.array("old")).otherwise(F.array(F.when(F.col("old").isNotNull(), ended), F.col("new")))
    both = (old.join(new, "trip_id", "full").select(F.explode(versions).alias("v"))
            .where("v IS NOT NULL").select("v.*"))
    return tables.replace_partitions(closed.unionByName(both), path, "pickup_month")


def fact_as_of(spark: SparkSession, path: str, delivery: int) -> DataFrame:
    """The fact as it was after ``delivery``."""
    history = tables.read_table(spark, path)
    return history.where((F.col("valid_from") <= delivery) & (F.col("valid_to").isNull() | (F.col("valid_to") > delivery))
                         ).select(*FACT_COLUMNS)
