"""Stored tables: partition-scoped writes, upserts, catalog registration.

Tables are plain Parquet folders partitioned by a month column. Every write
replaces exactly the partitions its batch holds and nothing else; an empty
batch therefore replaces nothing. ``commits`` makes sure that a write which
stops half-way can be completed. Upserts read only the partitions the batch
touches (the folders of the batch's own partition values), drop the rows the
batch replaces and rewrite those partitions. A batch is staged once in the shared checkpoint
folder first, which cuts its lineage and lets every later step reuse it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.session import list_files, path_exists, remove_own_folder, scratch_folder
from farebox.sources import commits


def write_month_partition(batch: DataFrame, path: str,
                          partition_cols=("year", "month"), name: str | None = None) -> int:
    """Write ``batch`` into a partitioned folder, replacing only its partitions.

    The batch is counted during the write, its plan runs once, and the count
    is returned. For an empty batch earlier data stays, and a table that does
    not exist yet is not created. A write with a ``name`` takes place once,
    however often it is repeated.
    """
    return commits.replace_partitions(batch, path, partition_cols, name)


def skip_empty_batch(batch: DataFrame, path: str, partition_cols=("year", "month")) -> int:
    """Count a batch while writing it; when it is empty nothing is replaced.

    Equivalent to ``write_month_partition``; named for the guarantee callers
    rely on.
    """
    return write_month_partition(batch, path, partition_cols)


def read_table(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Read a partitioned table; with ``merge_schema`` older files read NULL
    for columns added later (this reads every file footer, so month-scoped
    work uses ``read_partitions`` instead)."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def partition_folder(path: str, spec: dict) -> str:
    """Folder of one partition, e.g. ``{path}/year=2024/month=2``."""
    return path.rstrip("/") + "".join(f"/{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in spec.items())


def stored_months(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """(year, month) of the partitions that silver at ``path`` has, by a listing alone."""
    value = lambda name: int(name.split("=")[1])
    return sorted((value(y), value(m)) for y in list_files(spark, path) if y.startswith("year=")
                  for m in list_files(spark, f"{path}/{y}") if m.startswith("month="))


def read_partitions(spark: SparkSession, path: str, specs, merge_schema: bool = True) -> DataFrame | None:
    """Read only the given partitions of a table (each a dict of partition
    column to value), listing and merging schemas over those folders alone.
    Partitions that do not exist yet are skipped; None when none exists."""
    folders = [partition_folder(path, spec) for spec in specs]
    present = [f for f in folders if path_exists(spark, f)]
    if not present:
        return None
    return (spark.read.option("basePath", path).option("mergeSchema", str(merge_schema).lower())
            .parquet(*present))


def read_current(spark: SparkSession, path: str, specs, merge_schema: bool = True) -> DataFrame | None:
    """``read_partitions`` for a job that will replace them: interrupted writes to them are completed first."""
    commits.recover(spark, path, [partition_folder("", spec).lstrip("/") for spec in specs])
    return read_partitions(spark, path, specs, merge_schema)


def stage(spark: SparkSession, df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Materialize ``df`` as Parquet under the shared checkpoint folder and read it back."""
    where = scratch_folder(spark, label)
    df.write.option("compression", commits.COMPRESSION).parquet(where)
    return spark.read.parquet(where), where


def _key_match(left: DataFrame, right: DataFrame, keys, null_safe: bool):
    if not null_safe:
        return list(keys)
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert(spark: SparkSession, target_path: str, batch: DataFrame, keys, partition_col: str,
           null_safe: bool = False, merge_schema: bool = True, stage_batch: bool = True) -> dict:
    """Merge ``batch`` into the table at ``target_path``.

    Batch rows replace stored rows with equal keys, new keys are inserted and
    nothing is deleted. Keys must be unique within the batch, and each key
    must determine its partition (true for a trip id and its pickup month, and
    for report keys that include the month). ``null_safe`` matches NULL key
    parts to NULL. The first run creates the table. Only the partitions the
    batch touches are read and rewritten. A batch that is already
    materialized can skip staging (``stage_batch=False``). Returns row counts.
    """
    if stage_batch:
        staged, staged_path = stage(spark, batch, "upsert-batch")
    else:
        staged, staged_path = batch, None
    try:
        # The batch's distinct partition values (one per touched month, read
        # from the staged copy): only those folders of the stored table are
        # listed and read, however long its history.
        touched = [{partition_col: r[0]} for r in staged.select(partition_col).distinct().collect()]
        in_touched = read_current(spark, target_path, touched, merge_schema)
        if in_touched is None:
            written = write_month_partition(staged, target_path, (partition_col,))
            return {"batch_rows": written, "kept_rows": 0}
        batch_keys = staged.select(*keys)
        if null_safe:
            s_side, b_side = in_touched.alias("s"), batch_keys.alias("b")
            kept = s_side.join(b_side, _key_match(s_side, b_side, keys, True), "left_anti")
        else:
            kept = in_touched.join(batch_keys, list(keys), "left_anti")
        obs = Observation("kept")
        kept = kept.observe(obs, F.count(F.lit(1)).alias("rows"))
        merged = kept.unionByName(staged, allowMissingColumns=True)
        written = write_month_partition(merged, target_path, (partition_col,))
        kept_rows = int(obs.get["rows"])
        return {"batch_rows": written - kept_rows, "kept_rows": kept_rows}
    finally:
        if staged_path is not None:
            remove_own_folder(spark, staged_path)


def replace_partitions(batch: DataFrame, path: str, partition_col: str) -> int:
    """Replace the partitions ``batch`` holds, wholly, with its rows."""
    return write_month_partition(batch, path, (partition_col,))


def empty_partition(spark: SparkSession, path: str, spec: dict) -> None:
    """Leave a partition without rows. Its folder stays, with one file that holds the schema alone."""
    folder = partition_folder(path, spec)
    schema = spark.read.parquet(folder).schema
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(folder)


def register_external_table(spark: SparkSession, database: str, table: str, path: str,
                            database_location: str | None = None) -> str:
    """(Re)create an unmanaged Parquet table over ``path`` with its partitions discovered.

    Creates the namespace if absent, drops any earlier definition (data is not
    touched: the table is external), creates the table over the folder and
    registers every partition found there. Returns the qualified name.
    """
    loc = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet",
                              mergeSchema="true")
    spark.catalog.recoverPartitions(f"{database}.{table}")
    return f"{database}.{table}"


def scan_month_partition(spark: SparkSession, table: str, year: int, month: int) -> DataFrame:
    """One month of a registered table, selected by its partition values."""
    return spark.table(table).where((F.col("year") == year) & (F.col("month") == month))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a transformation under a name without storing it."""
    df.createOrReplaceTempView(name)
    return df
