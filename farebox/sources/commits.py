"""Replacing partitions of a table so that a stopped job loses no rows.

A batch is first written whole into a folder beside the table and counted on
the way. A marker file then commits it, and only then do its partitions replace
the table's. A job that stops before the marker leaves the table as it was. One
that stops after it may leave a partition half replaced, but the whole batch is
still there, and the next write to any of its partitions first brings it in.

A write can have a name. It then takes place once: repeated under the same name
after it was committed, it is only completed. Streams name their writes after
their micro-batches, which may be delivered twice.

Partitions that are new to the table are moved into it. Spark rewrites those
that replace others.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.session import list_files, move_folder, path_exists, remove_own_folder, write_small_file

DATA, COMMITTED, APPLIED = "data", "committed", "applied"
#: Trip ids are hexadecimal digits, which only a codec that also counts characters makes smaller.
COMPRESSION = "zstd"


def pending_folder(path: str) -> str:
    """Where the batches for the table at ``path`` wait."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/_pending/{name}"


def replace_partitions(batch: DataFrame, path: str, partition_cols, name: str | None = None) -> int:
    """Replace those partitions of the table at ``path`` that ``batch`` has rows for; the number of its rows.

    The batch's plan runs once, and may read the table itself. An empty batch
    changes nothing and creates no table. With a ``name`` that was committed
    before, the batch is not read at all.
    """
    spark = batch.sparkSession
    if name is not None and was_committed(spark, path, name):
        return 0
    own = f"{pending_folder(path)}/{name or uuid.uuid4().hex}"
    attempt = f"{own}/{DATA}" if name is None else f"{own}/{DATA}-{uuid.uuid4().hex[:8]}"
    counted = Observation("batch")
    (batch.observe(counted, F.count(F.lit(1)).alias("rows"))
     .write.option("compression", COMPRESSION).partitionBy(*partition_cols).parquet(attempt))
    rows = int(counted.get["rows"])
    if rows:
        touched = _partition_folders(spark, attempt, len(partition_cols))
        recover(spark, path, touched)
        write_small_file(spark, f"{own}/{COMMITTED}", json.dumps(
            {"data": attempt.rsplit("/", 1)[-1], "columns": list(partition_cols), "partitions": touched,
             "schema": batch.schema.jsonValue()}))
        _apply(spark, own, path)
    elif name is not None:
        write_small_file(spark, f"{own}/{COMMITTED}", "")
        write_small_file(spark, f"{own}/{APPLIED}", "")
    remove_own_folder(spark, own if name is None else attempt)
    return rows


def was_committed(spark: SparkSession, path: str, name: str) -> bool:
    """Whether the write of that name was committed; if it was stopped after that, it is completed first."""
    own = f"{pending_folder(path)}/{name}"
    if not path_exists(spark, f"{own}/{COMMITTED}"):
        return False
    if not path_exists(spark, f"{own}/{APPLIED}"):
        _apply(spark, own, path)
    return True


def recover(spark: SparkSession, path: str, partitions=None) -> int:
    """Complete committed batches whose job stopped before they were in the table; how many there were.

    With ``partitions`` (such as ``year=2024/month=2``), only batches that
    hold one of them, so that jobs on other months are left alone. The
    batches' folders stay.
    """
    done = 0
    for name in list_files(spark, pending_folder(path)):
        own = f"{pending_folder(path)}/{name}"
        entries = list_files(spark, own)
        if COMMITTED in entries and APPLIED not in entries:
            if partitions is None or set(partitions) & set(_record(spark, own)["partitions"]):
                _apply(spark, own, path)
                done += 1
    return done


def _record(spark: SparkSession, own: str) -> dict:
    return json.loads(spark.read.text(f"{own}/{COMMITTED}", wholetext=True).first()[0])


def _apply(spark: SparkSession, own: str, path: str) -> None:
    """Bring a committed batch into the table. Doing it again after a stop gives the same."""
    record = _record(spark, own)
    data, columns = f"{own}/{record['data']}", record["columns"]
    replacing = []
    for partition in _partition_folders(spark, data, len(columns)):
        if path_exists(spark, f"{path}/{partition}"):
            replacing.append(f"{data}/{partition}")
        else:
            move_folder(spark, f"{data}/{partition}", f"{path}/{partition}")
    if replacing:
        (spark.read.schema(StructType.fromJson(record["schema"])).option("basePath", data).parquet(*replacing)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
         .partitionBy(*columns).parquet(path))
    write_small_file(spark, f"{own}/{APPLIED}", "")


def _partition_folders(spark: SparkSession, data: str, depth: int) -> list[str]:
    """Relative names of the partitions below ``data``."""
    found = [""]
    for _ in range(depth):
        found = [f"{above}/{name}".lstrip("/") for above in found
                 for name in list_files(spark, f"{data}/{above}") if "=" in name]
    return found
