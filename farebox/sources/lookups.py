"""Lookup tables: payment codes and taxi zones, read with declared types.

Both are small and fixed (7 and 265 rows), so joins against them broadcast;
``bounded_broadcast`` checks the row count before promising that to Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import total_file_bytes

PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_type", T.LongType()),
    T.StructField("description", T.StringType()),
])

ZONE_SCHEMA = T.StructType([
    T.StructField("locationid", T.LongType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# Largest lookup we let Spark copy to every executor: on-disk bytes of its
# files, or rows when it has no files.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
BROADCAST_ROW_LIMIT = 1_000_000


def _read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path.lower().endswith(".csv"):
        # Only an empty field is NULL; codes such as NA and N/A stay text.
        return (spark.read.schema(schema).option("header", True).option("quote", '"')
                .option("mode", "FAILFAST").csv(path))
    return spark.read.schema(schema).parquet(path)


def load_payment_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Payment codes and descriptions, typed ``bigint`` and ``string``."""
    return _read_declared(spark, path, PAYMENT_SCHEMA)


def load_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Zones: ``locationid bigint``, ``borough``, ``zone``, ``service_zone`` strings."""
    return _read_declared(spark, path, ZONE_SCHEMA)


def dim_zone(zones: DataFrame) -> DataFrame:
    """The zone dimension: the lookup with its id column named ``location_id``."""
    return zones.select(
        F.col("locationid").cast("bigint").alias("location_id"),
        "borough", "zone", "service_zone",
    )


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT,
                      max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it is provably small.

    A file-backed lookup is measured by the on-disk size of its input files
    (a listing, no Spark job). A frame without files is measured by reading
    at most ``max_rows + 1`` rows. A side over the bound is left to Spark's
    own join selection (sort-merge or shuffled hash), so a "lookup" that
    grows never gets copied to every executor by this hint.
    """
    files = df.inputFiles()
    if files:
        if total_file_bytes(df.sparkSession, files) <= max_bytes:
            return F.broadcast(df)
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
