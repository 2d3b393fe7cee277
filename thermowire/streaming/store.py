"""Continuous delivery of readings into an external keyed store."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermowire.sources.ingest_target import QUARANTINE_SCHEMA, checked_rows
from thermowire.sources.sinks import Connection, reading_to_versioned_put, write_with_mapper


def store_stream(messages: DataFrame, connect: Callable[[int, int], Connection], rejected_path: str, checkpoint: str,
                 to_record: Callable[[Row], Any] = reading_to_versioned_put, zone: str = "UTC",
                 trigger: str | None = "1 second") -> StreamingQuery:
    """Start putting every accepted record of a topic stream into a keyed store.

    ``connect(partition, batch)`` opens one connection per partition and
    batch, and ``to_record`` maps a row to what is put.  Rows carry the table
    columns and ``micros, partition, offset``, the order of arrival: with it
    as the version of a put, neither late records nor repeated batches change
    what the store shows.  A failed put fails the batch.  Rejected records
    are appended to ``rejected_path`` with their reason, again if a batch is
    repeated.  ``trigger=None`` processes what is available and stops.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = checked_rows(batch, zone).persist()
        try:
            rejected = rows.where(F.col("status") == "rejected")
            rejected.select(*QUARANTINE_SCHEMA.fieldNames()).write.mode("append").parquet(rejected_path)
            accepted = rows.where(F.col("status") == "stored").withColumn("micros", F.unix_micros("timestamp"))
            write_with_mapper(accepted, connect, to_record, batch_id)
        finally:
            rows.unpersist()

    when = {"availableNow": True} if trigger is None else {"processingTime": trigger}
    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process).trigger(**when).start()
