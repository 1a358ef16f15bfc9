"""Staging: silver rows to typed per-service rows, then one aligned union.

All narrow: one projection per service and a union, no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import expressions as X
from farebox.functions.services import UNION_COLUMNS, UNION_TYPES, ServiceSpec


def _staged_column(name: str, source: str, kind: str):
    if kind == "long":
        return X.strict_long(source).alias(name)
    if kind == "double":
        return F.col(source).cast("double").alias(name)
    if kind == "string":
        return F.col(source).cast("string").alias(name)
    if kind == "ts":
        return F.col(source).cast("timestamp_ntz").alias(name)
    if kind == "month":
        return X.month_start(source).alias(name)
    raise ValueError(f"unknown staged kind {kind!r}")


def drop_unknown_vendor(df: DataFrame) -> DataFrame:
    """Drop rows whose ``vendor_id`` is NULL; every other row and column stays."""
    return df.where(F.col("vendor_id").isNotNull())


def stage_service(silver: DataFrame, spec: ServiceSpec, carry=()) -> DataFrame:
    """Type and trim one service's silver rows into its staged schema.

    Codes and counts become ``bigint`` rounded half away from zero, amounts
    stay ``double``, ``pickup_month`` is the first day of the pickup's month,
    the partition columns drop and rows without a vendor are removed.
    Columns named in ``carry`` (a fee added by a newer file layout) follow.
    """
    return drop_unknown_vendor(silver).select(
        *[_staged_column(n, s, k) for n, s, k in spec.staged], *carry)


def align_service_schema(staged: DataFrame, spec: ServiceSpec, carry=()) -> DataFrame:
    """Bring a staged service to the 22 union columns.

    Columns the service lacks get its fixed defaults; columns it has keep
    their values, NULLs included. ``congestion_surcharge`` is dropped;
    columns named in ``carry`` follow the 22.
    """
    have = set(staged.columns)
    cols = []
    for name in UNION_COLUMNS:
        if name in have:
            cols.append(F.col(name).cast(UNION_TYPES[name]).alias(name))
        else:
            cols.append(F.lit(spec.align_defaults[name]).cast(UNION_TYPES[name]).alias(name))
    return staged.select(*cols, *carry)


def union_services(*aligned: DataFrame) -> DataFrame:
    """Stack aligned services; every row stays, duplicates included."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)


def staged_union(silvers: dict[str, DataFrame], specs: dict[str, ServiceSpec],
                 carry=()) -> DataFrame:
    """Stage, align and union several services' silver rows, carrying the
    named extra columns along; they read NULL for a service without them."""
    own = {n: [c for c in carry if c in silvers[n].columns] for n in silvers}
    parts = [align_service_schema(stage_service(silvers[n], specs[n], own[n]), specs[n], own[n])
             for n in silvers]
    return union_services(*parts)
