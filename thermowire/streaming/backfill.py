"""Continuous merge of logger files into the reading table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from thermowire.operators.backfill import backfill_stored_rows, rejected_backfill
from thermowire.sources.ingest_target import IngestTarget, lasting_merge_position
from thermowire.sources.table import append_readings


def backfill_stream(rows: DataFrame, target: IngestTarget, rejected_path: str, checkpoint: str,
                    trigger: str | None = "1 second", name: str = "backfill") -> StreamingQuery:
    """Start merging a stream of flat logger readings into the table of ``target``.

    All batches take one place in the table's order of writes: after what it
    held when the first of them began.  The table keeps that place under
    ``name``, for restarts and replays, also on a new checkpoint.  So the
    highest ``reading_no`` of an id wins in whichever batch it comes, and
    topic records that are newer than the place win over all of them.
    Rejected rows are appended to ``rejected_path`` with their reason, again
    if a batch is repeated.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    target.check_zone(rows.sparkSession)
    written_at, merge_no = lasting_merge_position(rows.sparkSession, target, name)

    def process(batch: DataFrame, batch_id: int) -> None:
        rejected_backfill(batch).write.mode("append").parquet(rejected_path)
        append_readings(backfill_stored_rows(batch, target.zone, written_at, merge_no), target.table)

    when = {"availableNow": True} if trigger is None else {"processingTime": trigger}
    return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process).trigger(**when).start()
