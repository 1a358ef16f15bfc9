"""Raw monthly trip files: scanning and the per-row ingest steps.

A raw dataset holds the records of one service as delivered, one file per
month. Every row carries the name of the file it came in (``source_file``);
when the files themselves are read and the column is absent, it is taken
from the file path Spark reports for each row. The file name
(``{service}_tripdata_{YYYY}-{MM}.parquet``) gives the service and the file
month; nothing else is assumed about the folder layout.

All steps are narrow projections and filters: no shuffle, and the month
filters reach the Parquet scan.
"""

from __future__ import annotations

import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import expressions as X
from farebox.functions.services import (
    CANONICAL_RENAMES,
    DROPOFF_CANDIDATES,
    PICKUP_CANDIDATES,
    SERVICE_BY_PICKUP,
    ServiceSpec,
)
from farebox.session import parquet_files

SOURCE_FILE = "source_file"


def scan_raw(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a raw dataset, tagging each row with its file. Columns that only newer files have read NULL in the others."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scan_layouts(spark, *paths))


def scan_layouts(spark: SparkSession, *paths: str, year: int | None = None, month: int | None = None) -> list[DataFrame]:
    """A raw dataset as one frame for each file layout.

    Monthly files delivered over the years differ in columns and types. Spark
    reads the footers of all files in parallel. Where their types disagree, or
    files of two services met, the files are halved by name until each part
    agrees, which takes few steps as layouts change seldom. With ``year`` and
    ``month``, files named after another month are not opened at all.

    A file whose rows do not name their monthly file must be named by month
    itself; one that is not raises an error.
    """
    files = [f for path in paths for f in parquet_files(spark, path)]
    if not files:
        raise FileNotFoundError(f"no Parquet files in {list(paths)}")
    unnamed = [f for f in files if not _FILE_MONTH.search(f)]
    if year is not None:
        named = [f for f in files if (m := _FILE_MONTH.search(f)) and m[1] == f"{year:04d}-{month:02d}"]
        # Without any file for the month, one is read for its columns.
        files = named + unnamed or files[:1]
    layouts: dict[str, tuple] = {}
    for schema, part in _layouts(spark, files):
        layouts.setdefault(schema.json(), (schema, []))[1].extend(part)
    return [_tagged(spark.read.schema(schema).parquet(*part), set(unnamed) & set(part), len(part))
            for schema, part in layouts.values()]


def _tagged(df: DataFrame, unnamed: set[str], files: int) -> DataFrame:
    """Rows with ``source_file``, taken from their path where they do not carry it."""
    path = F.col("_metadata.file_path")
    if SOURCE_FILE not in df.columns:
        if unnamed:
            raise ValueError(f"no month in the names of {sorted(unnamed)}")
        return df.withColumn(SOURCE_FILE, path)
    if files == 1:
        return df
    if unnamed:  # the column's statistics spare reading it
        lost = df.where(F.col(SOURCE_FILE).isNull()).select(path.alias("path")).where(~F.col("path").rlike(_FILE_MONTH.pattern))
        if found := lost.first():
            raise ValueError(f"no month in the name of {found[0]}")
    return df.withColumn(SOURCE_FILE, F.coalesce(SOURCE_FILE, path))


_FILE_MONTH = re.compile(r"_tripdata_(\d{4}-\d{2})")


def _layouts(spark: SparkSession, files: list[str]) -> list[tuple]:
    """(schema, files) of parts that can be read together."""
    try:
        schema = spark.read.option("mergeSchema", "true").parquet(*files).schema
        names = {c.lower() for c in schema.names}
        if len(files) == 1 or sum(c in names for c in PICKUP_CANDIDATES) < 2:
            return [(schema, files)]
    except (PySparkException, Py4JJavaError) as error:
        if len(files) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    middle = len(files) // 2
    return _layouts(spark, files[:middle]) + _layouts(spark, files[middle:])


def month_file_suffix(service: str, year: int, month: int) -> str:
    return f"{service}_tripdata_{year:04d}-{month:02d}.parquet"


def select_file_month(raw: DataFrame, service: str, year: int, month: int) -> DataFrame:
    """Rows delivered in one service's file for one month (a pushed-down string filter)."""
    return raw.where(F.col(SOURCE_FILE).endswith(month_file_suffix(service, year, month)))


def scan_raw_month(spark: SparkSession, path: str, service: str, year: int, month: int) -> DataFrame:
    """One service's monthly file as delivered, every raw column unchanged."""
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scan_layouts(spark, path, year=year, month=month))
    return select_file_month(raw, service, year, month)


def service_of(raw: DataFrame) -> str:
    """The service whose records these are, told by their time columns."""
    return SERVICE_BY_PICKUP[raw_column(raw, PICKUP_CANDIDATES).lower()]


def _lookup(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def raw_column(raw: DataFrame, candidates) -> str:
    """The first column of ``raw`` whose lower-cased name is among ``candidates``."""
    names = _lookup(raw)
    for c in candidates:
        if c in names:
            return names[c]
    raise ValueError(f"none of {candidates} among {raw.columns}")


def resolve_time_columns(raw: DataFrame) -> DataFrame:
    """Replace the service-prefixed time columns by ``pickup_datetime`` and
    ``dropoff_datetime``: the ``lpep_*`` column where present, else ``tpep_*``,
    pickup and drop-off chosen independently. Column positions are kept."""
    names = _lookup(raw)
    pick = next((names[c] for c in PICKUP_CANDIDATES if c in names), None)
    drop = next((names[c] for c in DROPOFF_CANDIDATES if c in names), None)
    if pick is None or drop is None:
        raise ValueError(f"no pickup/drop-off time columns among {raw.columns}")
    time_cols = {c for c in raw.columns if c.lower() in PICKUP_CANDIDATES + DROPOFF_CANDIDATES}
    out = []
    for c in raw.columns:
        if c == pick:
            out.append(F.col(c).alias("pickup_datetime"))
        elif c == drop:
            out.append(F.col(c).alias("dropoff_datetime"))
        elif c not in time_cols:
            out.append(F.col(c))
    return raw.select(*out)


def rename_canonical(df: DataFrame) -> DataFrame:
    """Give raw columns their canonical names (case-insensitive); others pass through."""
    return df.select(*[
        F.col(c).alias(CANONICAL_RENAMES.get(c.lower(), c)) for c in df.columns
    ])


def canonicalize(raw: DataFrame) -> DataFrame:
    """Time resolution and canonical renames, in one projection."""
    return rename_canonical(resolve_time_columns(raw))


def conform_types(df: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Cast the service's known columns to their silver types and spelling.

    Matching is case-insensitive, so ``airport_fee`` lands as ``Airport_fee``
    and a ``bigint`` passenger count as ``double``. Columns the service does
    not know (a newly added fee, say) pass through with their own type, so a
    wider file widens silver instead of failing.
    """
    known = {k.lower(): (k, t) for k, t in spec.silver_types.items()}
    out = []
    for c in df.columns:
        if c.lower() in known:
            name, typ = known[c.lower()]
            out.append(F.col(c).cast(typ).alias(name))
        else:
            out.append(F.col(c))
    return df.select(*out)


def in_file_window(ts: str = "pickup_datetime") -> Column:
    """True when the pickup lies inside its own file's month (per-row file month)."""
    return X.in_file_month(ts, SOURCE_FILE)


def filter_month_window(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Keep rows whose pickup is inside their file's month; NULL pickups drop."""
    return df.where(in_file_window(ts))


def filter_literal_month(df: DataFrame, year: int, month: int, ts: str = "pickup_datetime") -> DataFrame:
    """Keep pickups inside one given month, with literal bounds Parquet can use."""
    lo, hi = X.literal_month_bounds(year, month)
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def tag_service_and_period(df: DataFrame, year: int | Column | None = None,
                           month: int | Column | None = None) -> DataFrame:
    """Add ``taxi_type`` from the file name and ``year`` / ``month`` of the run.

    With no explicit period, each row is tagged with its own file month, which
    is what a run over that file would use.
    """
    fy, fm = X.file_month_parts(SOURCE_FILE)
    y = fy if year is None else (F.lit(year) if isinstance(year, int) else year)
    m = fm if month is None else (F.lit(month) if isinstance(month, int) else month)
    return df.withColumns({
        "taxi_type": X.service_from_file(SOURCE_FILE),
        "year": y.cast("int"),
        "month": m.cast("int"),
    })


def silver_rows(raw: DataFrame, spec: ServiceSpec, year: int | None = None,
                month: int | None = None) -> DataFrame:
    """Raw rows to silver rows: in-window pickups, canonical names and types,
    service and period tags, ``source_file`` dropped.

    With ``year``/``month`` the batch is one file month and the window uses
    literal bounds; without, every row is judged against its own file month.
    """
    df = canonicalize(raw)
    if year is None:
        df = filter_month_window(df)
    else:
        df = filter_literal_month(df, year, month)
    df = conform_types(df, spec)
    df = tag_service_and_period(df, year, month)
    return df.drop(SOURCE_FILE)


def silver_of_layouts(layouts: list[DataFrame], spec: ServiceSpec, year: int | None = None,
                      month: int | None = None) -> DataFrame:
    """Silver rows of every layout in one frame; a column that a layout lacks reads NULL."""
    # A month may come in several files, with more after the month in their names.
    parts = [raw.where(F.col(SOURCE_FILE).contains(f"{spec.name}_tripdata_{year:04d}-{month:02d}")) if year else raw
             for raw in layouts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [silver_rows(raw, spec, year, month) for raw in parts])
