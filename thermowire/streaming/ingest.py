"""Continuous ingest of the topic into the keyed reading table.

Each micro-batch is written by :func:`write_checked` -- stored rows appended
to the day-partitioned table, rejected records to the quarantine -- in one
pass.  No streaming state is needed for last-write-wins: the table is
resolved on read, so the winner of an id does not depend on the batch that
carried it, a replayed batch only appends identical rows, and a restart
resumes from the checkpoint.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thermowire.sources.ingest_target import IngestTarget, checked_rows, write_checked
from thermowire.sources.live_table import LiveTable
from thermowire.streaming.rollup import next_version, refresh_rollup

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_read", T.LongType()),
        T.StructField("n_accepted", T.LongType()),
        T.StructField("n_rejected", T.LongType()),
        T.StructField("n_written", T.LongType()),
        T.StructField("processed_at_us", T.LongType()),
    ]
)


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def read_ingest_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Per-batch ingest figures, one row per batch.

    ``foreachBatch`` runs a batch again after a failure, which appends its
    figures again; the latest row of each batch is kept.
    """
    from thermowire.operators.resolve import latest_per_key

    figures = spark.read.schema(METRICS_SCHEMA).parquet(metrics_path)
    return latest_per_key(figures, ["batch_id"], ["processed_at_us"])


def ingest_batch_function(target: IngestTarget | LiveTable, metrics_path: str | None = None, rollup_path: str | None = None,
                          on_error: str = "quarantine", first_version: int = 0) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` body of :func:`ingest_stream`; rollup figures are numbered from ``first_version`` on."""

    def record(spark: SparkSession, batch_id: int, figures: dict[str, int]) -> None:
        if metrics_path is None:
            return
        counts = [int(figures.get(name, 0)) for name in ("n_read", "n_accepted", "n_rejected", "n_written")]
        row = (batch_id, *counts, time.time_ns() // 1000)
        spark.createDataFrame([row], METRICS_SCHEMA).coalesce(1).write.mode("append").parquet(metrics_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():  # Spark reports no observed figures for a plan without rows
            record(spark, batch_id, {})
            return
        observation, written = Observation(f"ingest-{batch_id}"), Observation(f"written-{batch_id}")
        rows = checked_rows(batch, target.zone)
        if rollup_path is not None:
            rows = rows.persist()
        try:
            write_checked(rows, target.part(), observation, on_error, written)
            figures = observation.get | written.get
            if rollup_path is not None and figures.get("n_accepted", 0):
                touched = rows.where(F.col("status") == "stored")
                refresh_rollup(spark, target.table, touched, rollup_path, first_version + batch_id)
        finally:
            if rollup_path is not None:
                rows.unpersist()
        record(spark, batch_id, figures)

    return process


def ingest_stream(messages: DataFrame, target: IngestTarget | LiveTable, checkpoint: str, trigger: str | None = "1 second",
                  metrics_path: str | None = None, rollup_path: str | None = None,
                  query_name: str | None = None, on_error: str = "quarantine") -> StreamingQuery:
    """Start ingesting a topic stream into ``target``.

    ``checkpoint`` is required: it holds the consumed offsets, so a restart
    resumes where the last committed batch ended.  ``trigger`` is the
    processing-time interval (one second by default); ``None`` processes
    what is available and stops.  ``metrics_path`` receives one row per
    batch (records read, accepted, rejected, rows written); ``rollup_path``
    keeps per-(device, hour) maximum and count up to date (see
    :mod:`thermowire.streaming.rollup`).  ``on_error="fail"`` stops the
    query at the first rejected record instead of quarantining it.  A
    :class:`LiveTable` can be compacted meanwhile; it takes no rollup.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    if rollup_path is not None and isinstance(target, LiveTable):
        raise ValueError("a live table takes no rollup")
    spark = messages.sparkSession
    target.check_zone(spark)
    first_version = next_version(spark, rollup_path) if rollup_path is not None else 0
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        ingest_batch_function(target, metrics_path, rollup_path, on_error, first_version)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Block until the query has processed all available input, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
