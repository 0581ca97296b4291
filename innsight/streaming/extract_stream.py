"""Structured Streaming over delivered booking lines.

Every stream reads the extract folder with a fixed text schema, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` into a sink folder per batch id.
Exactly-once *effect* comes from the shape of what is written, not from the sink:

* running totals are written in update mode as (key, batch_id, totals); a reader keeps the
  row of the highest batch id per key. A batch replayed after a failure writes the same
  rows again, which changes nothing;
* upsert lines are written as they are; merging keeps the latest received line per
  booking, so a replayed batch changes nothing either.

``run_to_completion`` drives a stream with an available-now trigger: it processes whatever
has arrived (in as many micro-batches as the rate limit asks), stops, and on the next call
resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.booking import cancel_flag
from innsight.sources.extract import LINE_KEY, parse_extract, upsert_bookings, winning_lines
from innsight.sources.schema import BOOKING_COLUMNS, EXTRACT_SCHEMA
from innsight.sources.storage import is_directory, path_exists


def read_extract_stream(spark: SparkSession, extract_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines as a stream. A single-file path streams that file from its folder."""
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, extract_path):
        return reader.parquet(extract_path)
    folder, name = os.path.split(extract_path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_to_completion(writer) -> None:
    """Start a stream writer with an available-now trigger and wait until it has caught up."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(sink_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            f"{sink_path}/batch={batch_id}")
    return write


def latest_totals(spark: SparkSession, sink_path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current totals per key from an update-mode sink: the row of the highest batch id."""
    rows = spark.read.parquet(sink_path)
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _deduplicated(lines: DataFrame) -> DataFrame:
    """Drop re-sent copies of a line (same file and line number), whenever they arrive.

    There is no watermark: files may come in any order after a backfill, and a watermark would
    drop every line behind it. The stream's state holds one key per line, spread over the
    shuffle partitions; with the RocksDB state store it lies on disk.
    """
    return lines.dropDuplicates(LINE_KEY)


HOURLY_KEYS = ["window_start", "booking_platform"]
HOURLY_VALUES = ["lines", "cancelled_lines"]


def hourly_platform_counts(spark: SparkSession, extract_path: str, sink_path: str, checkpoint_path: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines and cancelled lines per hour of receipt and platform.

    Hour windows are keyed by event time (received_at); a line counts in its own window
    however late it arrives. State per window is one row per platform.
    """
    lines = _deduplicated(read_extract_stream(spark, extract_path, max_files_per_trigger))
    platform = F.trim("booking_platform")
    counts = lines.groupBy(F.window("received_at", "1 hour").alias("w"), platform.alias("booking_platform")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(cancel_flag("booking_status")).alias("cancelled_lines"),
    ).select(F.col("w.start").alias("window_start"), "booking_platform", "lines", "cancelled_lines")
    run_to_completion(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
                      .foreachBatch(_batch_writer(sink_path)))
    return latest_totals(spark, sink_path, HOURLY_KEYS, HOURLY_VALUES)


KPI_KEYS = ["check_in_date", "booking_platform"]
KPI_VALUES = ["lines", "cancelled_lines", "realized_revenue"]


def extract_kpis(spark: SparkSession, extract_path: str, sink_path: str, checkpoint_path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running lines, cancellations and realized revenue per check-in date and platform."""
    lines = _deduplicated(read_extract_stream(spark, extract_path, max_files_per_trigger))
    valid = parse_extract(lines).where("valid")
    totals = valid.groupBy(*KPI_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(cancel_flag("booking_status")).alias("cancelled_lines"),
        F.coalesce(F.sum("revenue_realized"), F.lit(0)).cast("long").alias("realized_revenue"),
    )
    run_to_completion(totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
                      .foreachBatch(_batch_writer(sink_path)))
    return latest_totals(spark, sink_path, KPI_KEYS, KPI_VALUES)


def stream_upsert(spark: SparkSession, bookings: DataFrame, extract_path: str, changes_path: str,
                  quarantine_path: str, checkpoint_path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply delivered lines to the bookings table as they arrive.

    Each micro-batch keeps only its winning line per booking id in the change log and sends
    invalid lines to quarantine. The bookings table is then the upsert of the base table with
    the whole change log; the winner is the same whatever the batching or arrival order,
    because "latest received_at, then file, then line" is a total order.
    """
    lines = read_extract_stream(spark, extract_path, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_extract(batch)
        tag = F.lit(batch_id).cast("long")
        winning_lines(parsed.where("valid")).withColumn("batch_id", tag).write.mode("append").parquet(
            f"{changes_path}/batch={batch_id}")
        parsed.where(~F.col("valid")).withColumn("batch_id", tag).write.mode("append").parquet(
            f"{quarantine_path}/batch={batch_id}")

    run_to_completion(lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(apply))
    if not path_exists(spark, changes_path):
        return bookings.select(*BOOKING_COLUMNS)
    changes = spark.read.parquet(changes_path).drop("batch_id", "batch")
    return upsert_bookings(bookings, changes)
