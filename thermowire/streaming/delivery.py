"""Running producer delivery totals over the delivery log as a stream."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thermowire.operators.delivery import delivery_totals

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("attempted", T.LongType()),
        T.StructField("succeeded", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at_us", T.LongType()),
    ]
)


def delivery_totals_stream(outcomes: DataFrame, output_path: str, checkpoint: str,
                           trigger: str | None = "5 seconds") -> StreamingQuery:
    """Maintain ``attempted, succeeded, failed`` over a stream of send outcomes.

    A global streaming aggregation: each task folds its rows into partial
    counts and the state store keeps the running totals, so every emitted
    result covers exactly the rows consumed so far.  Each trigger appends
    the current totals to ``output_path``, which belongs to this checkpoint alone.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")

    def write(batch: DataFrame, batch_id: int) -> None:
        stamp = time.time_ns() // 1000
        batch.select(
            "attempted", "succeeded", "failed", F.lit(batch_id).cast("long").alias("batch_id"),
            F.lit(stamp).cast("long").alias("written_at_us"),
        ).coalesce(1).write.mode("append").parquet(output_path)

    writer = (
        delivery_totals(outcomes)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def latest_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """The most recent totals written by :func:`delivery_totals_stream`."""
    history = spark.read.schema(TOTALS_SCHEMA).parquet(output_path)
    return history.orderBy(F.col("batch_id").desc(), F.col("written_at_us").desc()).limit(1).select(
        "attempted", "succeeded", "failed"
    )
