"""Structured Streaming over monthly raw files as they land.

* ``start_silver_ingest``: the stream carries the names of landed files; each
  is read with its own layout and ingested like a batch month (in-window rows,
  canonical names, tags). Its rows join what silver holds of their months,
  whether a batch or a stream brought it. The checkpoint records processed
  files, and a micro-batch is written under its own name, which a replay finds
  committed, so every file lands exactly once across stops and restarts.
* ``start_fact_upkeep``: landed files of all services go straight into the
  trip fact, where a late arrival can replace a stored row, and the reports of
  the months they touch are rewritten.
* ``start_hourly_zone_counts``: tumbling one-hour windows of pickups per
  zone with a lateness bound; a window is appended once the watermark passes
  it. ``hourly_zone_counts`` reads the sink plus the windows still open in
  the checkpointed state, which is the final answer for a finished input.
* ``start_trip_dedup``: one row per trip key across both services, kept on
  first arrival; the watermark lets Spark drop keys it can no longer see.

A micro-batch takes ``files_per_trigger`` files, or all that have landed with
``None``. A month that comes in several files must be taken whole by the queries
with a lateness bound: its later days would make earlier ones late.

Trip times are wall-clock ``TIMESTAMP_NTZ``; watermarks need an instant, so
each pickup is mapped to the instant with the same wall clock in UTC (and
back), which no session time zone can shift.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from farebox.functions.services import SERVICES, TRIP_KEY_REPORT_ORDER, service_spec
from farebox.operators.staging import align_service_schema, stage_service, staged_union
from farebox.plans import refresh
from farebox.plans.layout import Landing, Warehouse
from farebox.sources import commits, tables
from farebox.sources import raw as rawsrc

_EPOCH = "1970-01-01 00:00:00"


def wall_clock_instant(ntz: str | Column) -> Column:
    """The instant whose UTC wall clock equals the zoneless timestamp."""
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(ntz) if isinstance(ntz, str) else ntz))


def instant_wall_clock(ts: str | Column) -> Column:
    """The zoneless UTC wall clock of an instant (inverse of ``wall_clock_instant``)."""
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_add("MICROSECOND", micros, epoch)


def _file_reader(spark: SparkSession, files_per_trigger: int | None) -> DataStreamReader:
    """A reader of files at any depth; without a number, a micro-batch takes all that have landed."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return reader if files_per_trigger is None else reader.option("maxFilesPerTrigger", files_per_trigger)


def raw_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Raw files under ``landing_dir`` as a stream, oldest first, whole files
    per micro-batch; the schema is taken from the files already landed."""
    schema = spark.read.option("recursiveFileLookup", "true").parquet(landing_dir).schema
    stream = _file_reader(spark, files_per_trigger).schema(schema).parquet(landing_dir)
    if rawsrc.SOURCE_FILE not in stream.columns:
        stream = stream.withColumn(rawsrc.SOURCE_FILE, F.col("_metadata.file_path"))
    return stream


#: Columns of Spark's source for whole files; the content is never asked for, so it is not read.
_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"


def landed_files(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The paths of Parquet files as they land at or below ``landing_dir``, oldest first."""
    return (_file_reader(spark, files_per_trigger).format("binaryFile").schema(_FILE_COLUMNS)
            .option("pathGlobFilter", "*.parquet").load(landing_dir).select("path"))


def _start_file_job(files: DataFrame, checkpoint: str, job) -> StreamingQuery:
    """Hand the layouts of each micro-batch's files to ``job`` with the batch's number, until all landed files are done."""
    def read(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]  # as many as the trigger allows
        if paths:
            job(rawsrc.scan_layouts(files.sparkSession, *paths), batch_id)

    return (files.writeStream.foreachBatch(read).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_silver_ingest(spark: SparkSession, landing_dir: str, warehouse: Warehouse, service: str,
                        checkpoint: str, files_per_trigger: int | None = 1) -> StreamingQuery:
    """Ingest every file that has landed (and not been ingested before) into
    the service's silver, then stop; run again as more files land. Rows that
    silver holds already stay, and months without new rows are not touched."""
    target, stream = warehouse.silver(service), hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def join_silver(layouts: list[DataFrame], batch_id: int) -> None:
        name = f"stream-{stream}-{batch_id}"
        if commits.was_committed(spark, target, name):
            return
        rows = rawsrc.silver_of_layouts(layouts, service_spec(service))
        months = [r.asDict() for r in rows.select("year", "month").distinct().collect()]  # reads two columns only
        stored = tables.read_current(spark, target, months)
        whole = rows if stored is None else stored.unionByName(rows, allowMissingColumns=True)
        tables.write_month_partition(whole, target, name=name)

    return _start_file_job(landed_files(spark, landing_dir, files_per_trigger), checkpoint, join_silver)


def start_fact_upkeep(spark: SparkSession, landing_dir: str, lookups: Landing, warehouse: Warehouse,
                      checkpoint: str, files_per_trigger: int | None = 1) -> StreamingQuery:
    """Keep the fact and its reports current with the files that land, of any
    service, month and layout, then stop; run again as more files land.

    Each micro-batch rewrites the months its rows fall in, so let a trigger
    take as many files as have usually landed by then.
    """
    def keep_current(layouts: list[DataFrame], batch_id: int) -> None:
        silver: dict[str, list[DataFrame]] = {}
        for layout in layouts:
            silver.setdefault(rawsrc.service_of(layout), []).append(layout)
        silvers = {s: rawsrc.silver_of_layouts(parts, service_spec(s)) for s, parts in silver.items()}
        carry = sorted({c for s, df in silvers.items() for c in refresh.added_columns(df, s)})
        months = refresh.merge_arrivals(spark, lookups, warehouse, staged_union(silvers, SERVICES, carry))
        refresh.replace_report_months(spark, warehouse, months)

    return _start_file_job(landed_files(spark, landing_dir, files_per_trigger), checkpoint, keep_current)


def start_hourly_zone_counts(spark: SparkSession, landing_dir: str, output_path: str,
                             checkpoint: str, lateness: str = "1 day",
                             files_per_trigger: int | None = 1) -> StreamingQuery:
    """Hourly pickup counts per zone over in-window rows with a known vendor."""
    rows = rawsrc.canonicalize(raw_file_stream(spark, landing_dir, files_per_trigger))
    rows = rows.where(rawsrc.in_file_window("pickup_datetime") & F.col("vendor_id").isNotNull())
    counts = (rows.withColumns({"event_time": wall_clock_instant("pickup_datetime"),
                                "pickup_location_id": F.col("pickup_location_id").cast("bigint")})
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("window"), "pickup_location_id")
              .agg(F.count(F.lit(1)).alias("trips")))
    return (counts.writeStream.outputMode("append").format("parquet")
            .option("path", output_path).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def hourly_zone_counts(spark: SparkSession, output_path: str, checkpoint: str) -> DataFrame:
    """Windows already emitted plus those still open in the checkpointed state."""
    emitted = spark.read.parquet(output_path).select(
        F.col("window.start").alias("start"), "pickup_location_id", "trips")
    state = spark.read.format("statestore").load(checkpoint)
    # The value is the count's aggregation buffer, a struct with one field.
    buffer_field = state.schema["value"].dataType.fieldNames()[0]
    state = state.select(F.col("key.window.start").alias("start"),
                         F.col("key.pickup_location_id").alias("pickup_location_id"),
                         F.col("value").getField(buffer_field).alias("trips"))
    both = emitted.unionByName(state)
    return both.select(instant_wall_clock("start").alias("window_start"), "pickup_location_id",
                       F.col("trips").cast("bigint").alias("trips"))


def _staged_stream(spark: SparkSession, landing_dir: str, service: str, lateness: str,
                   files_per_trigger: int | None) -> DataFrame:
    """One service's staged rows with a watermark of their own, so that a service ahead of the others
    makes none of their rows late: the query as a whole waits for the slowest."""
    spec = service_spec(service)
    silver = rawsrc.silver_rows(raw_file_stream(spark, landing_dir, files_per_trigger), spec)
    staged = align_service_schema(stage_service(silver, spec), spec)
    return staged.withColumn("event_time", wall_clock_instant("pickup_datetime")).withWatermark("event_time", lateness)


def start_trip_dedup(spark: SparkSession, landing_dirs: dict, output_path: str, checkpoint: str,
                     lateness: str = "1 day", files_per_trigger: int | None = 1) -> StreamingQuery:
    """Staged rows of every service's landed files, one row per trip key."""
    staged = reduce(DataFrame.unionByName, [_staged_stream(spark, d, s, lateness, files_per_trigger)
                                            for s, d in landing_dirs.items() if s in SERVICES])
    keys = list(TRIP_KEY_REPORT_ORDER)
    deduped = staged.dropDuplicates(keys + ["event_time"])
    out = deduped.select(*keys, "dropoff_datetime", "total_amount")
    return (out.writeStream.outputMode("append").format("parquet")
            .option("path", output_path).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
