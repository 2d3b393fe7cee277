"""Streaming jobs, each run over the available input until it is consumed.

Every job starts its stream with a checkpoint under the shared folder and
the trigger the job uses in production, processes all available records,
stops, and returns what the stream wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermowire.operators.cells import CELL_COLUMNS, to_cells
from thermowire.plans import inputs
from thermowire.plans.ingest_jobs import READINGS_SQL, ingest_to_new_table
from thermowire.plans.store_jobs import PUT_SCHEMA
from thermowire.schema import TABLE_COLUMNS
from thermowire.sources.ingest_target import IngestTarget, read_quarantine
from thermowire.sources.live_table import LiveTable
from thermowire.sources.sinks import JsonLinesStore
from thermowire.sources.table import compact_table, read_mapped_table, read_stored
from thermowire.sources.workspace import run_dir
from thermowire.streaming.backfill import backfill_stream
from thermowire.streaming.delivery import delivery_totals_stream as start_delivery_totals
from thermowire.streaming.delivery import latest_totals
from thermowire.streaming.ingest import ingest_stream, read_ingest_metrics, run_to_end
from thermowire.streaming.rollup import read_device_rollup, read_hourly_rollup
from thermowire.streaming.publish import publish_stream as start_publish
from thermowire.streaming.silence import silence_stream
from thermowire.streaming.store import store_stream


def _run_ingest(spark: SparkSession, tables_dir: str, job: str, metrics: bool = False,
                rollup: bool = False) -> tuple[IngestTarget, str]:
    root = run_dir(spark, job)
    target = IngestTarget(f"{root}/table")
    query = ingest_stream(
        inputs.messages_stream(spark, tables_dir),
        target,
        checkpoint=f"{root}/checkpoint",
        trigger="1 second",
        metrics_path=f"{root}/metrics" if metrics else None,
        rollup_path=f"{root}/rollup" if rollup else None,
    )
    run_to_end(query)
    return target, root


def ingest_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream topic records into the reading table in one-second micro-batches; read it back resolved."""
    target, _ = _run_ingest(spark, tables_dir, "ingest_topic_stream")
    return read_mapped_table(spark, target.table).select(*TABLE_COLUMNS)


def quarantine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream topic records, routing rejected ones to the quarantine; read the quarantine back."""
    target, _ = _run_ingest(spark, tables_dir, "quarantine_stream")
    return read_quarantine(spark, target).select("partition", "offset", "json", "reason")


def per_batch_ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch figures of the streaming ingest: records read, accepted, rejected, rows written."""
    _, root = _run_ingest(spark, tables_dir, "per_batch_ingest_metrics", metrics=True)
    return read_ingest_metrics(spark, f"{root}/metrics")


def max_temperature_per_device_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device maximum temperature kept up to date while the topic is streamed in."""
    _, root = _run_ingest(spark, tables_dir, "max_temperature_per_device_stream", rollup=True)
    return read_device_rollup(spark, f"{root}/rollup").select("deviceId", "max_temperature")


def readings_per_device_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device stored reading count kept up to date while the topic is streamed in."""
    _, root = _run_ingest(spark, tables_dir, "readings_per_device_stream", rollup=True)
    return read_device_rollup(spark, f"{root}/rollup").select("deviceId", "n_readings")


def hourly_max_temperature_per_device_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device hourly maximum and reading count kept up to date while the topic is streamed in."""
    _, root = _run_ingest(spark, tables_dir, "hourly_max_temperature_per_device_stream", rollup=True)
    return read_hourly_rollup(spark, f"{root}/rollup")


def compact_reading_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the stream-built table to a new location, one physical row per id; read it unresolved."""
    target, root = _run_ingest(spark, tables_dir, "compact_reading_table")
    compacted = f"{root}/compacted"
    compact_table(spark, target.table, compacted)
    return read_stored(spark, compacted).select(*TABLE_COLUMNS)


def ingest_and_compact(messages: DataFrame, table: LiveTable, checkpoint: str) -> None:
    """Ingest what a topic stream has available, then compact the table and delete what that replaced.

    Another stream, on another checkpoint, may write to the table meanwhile.
    """
    run_to_end(ingest_stream(messages, table, checkpoint))
    table.compact(messages.sparkSession)
    table.remove_replaced(messages.sparkSession)


def silent_device_alerts(spark: SparkSession, tables_dir: str, limit: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """One alert for each time that a device stopped sending for longer than ``limit``."""
    root = run_dir(spark, "silent_device_alerts")
    run_to_end(silence_stream(inputs.messages_stream(spark, tables_dir), limit, f"{root}/alerts", f"{root}/checkpoint"))
    return spark.read.schema("deviceId string, silent_since timestamp").parquet(f"{root}/alerts")


def publish_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream flat backfill rows to the topic as envelope messages; read the published files back."""
    root = run_dir(spark, "publish_stream")
    query = start_publish(inputs.backfill_stream(spark, tables_dir), f"{root}/topic", f"{root}/checkpoint")
    run_to_end(query)
    return spark.read.parquet(f"{root}/topic").select("key", "value", "topic")


def delivery_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running delivery totals over the delivery log read as a stream; the latest totals."""
    root = run_dir(spark, "delivery_totals_stream")
    query = start_delivery_totals(inputs.send_outcomes_stream(spark, tables_dir), f"{root}/totals",
                                  f"{root}/checkpoint")
    run_to_end(query)
    return latest_totals(spark, f"{root}/totals")


def shown_cells(spark: SparkSession, store: str) -> DataFrame:
    """The cells that a :class:`JsonLinesStore` of versioned puts shows: per row, those of its highest version."""
    version = "micros long, partition int, offset long"
    puts = spark.read.schema(T.StructType([*PUT_SCHEMA.fields, T.StructField("version", T.StructType.fromDDL(version))])).json(store)
    rows = puts.groupBy(F.col("row").alias("id")).agg(F.max_by("cells", "version").alias("cells"))
    return to_cells(rows.select("id", *[F.col("cells").getField(cell).alias(name) for cell, name in CELL_COLUMNS.items()]))


def store_record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream topic records into an external keyed store; the cells that the store shows in the end."""
    root = run_dir(spark, "store_record_stream")
    run_to_end(store_stream(inputs.messages_stream(spark, tables_dir), JsonLinesStore.connector(f"{root}/store"),
                            f"{root}/rejected", f"{root}/checkpoint"))
    return shown_cells(spark, f"{root}/store")


def ingest_backfill_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge logger files into the topic-built table as they arrive; read the table back resolved."""
    target = ingest_to_new_table(spark, tables_dir, "ingest_backfill_stream")
    root = run_dir(spark, "ingest_backfill_stream")
    run_to_end(backfill_stream(inputs.backfill_stream(spark, tables_dir), target, f"{root}/rejected", f"{root}/checkpoint"))
    return read_mapped_table(spark, target.table).select(*TABLE_COLUMNS)


SILENT_DEVICE_ALERTS_SQL = READINGS_SQL + """,
signs AS (
  SELECT deviceId, epoch_us("timestamp") AS seen, lead(epoch_us("timestamp")) OVER (PARTITION BY deviceId ORDER BY "timestamp") AS next
  FROM accepted_keyed
)
SELECT deviceId, make_timestamptz(seen) AS silent_since FROM signs
WHERE coalesce(next, (SELECT max(epoch_us("timestamp")) FROM messages)) > seen + 21600000000
"""
