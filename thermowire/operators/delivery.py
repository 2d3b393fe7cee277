"""Producer delivery figures from the send log (one row per send attempt).

An attempt is counted before its outcome is known, so a null ``ok``
(outcome unknown) counts only as attempted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _totals(ok: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(~ok).alias("failed"),
    ]


def delivery_totals(outcomes: DataFrame, ok: str = "ok") -> DataFrame:
    """``attempted, succeeded, failed`` over the whole log; an empty log gives 0, 0, 0."""
    return outcomes.agg(*_totals(F.col(ok)))


def delivery_totals_per_device(outcomes: DataFrame, device: str = "device_id", ok: str = "ok") -> DataFrame:
    """``device_id, attempted, succeeded, failed`` per device."""
    return outcomes.groupBy(device).agg(*_totals(F.col(ok)))


def error_type(error: Column) -> Column:
    """The text of an error before its first ``:``, white space trimmed; null stays null."""
    head = F.substring_index(error, ":", 1)
    return F.regexp_replace(head, r"^\s+|\s+$", "")


def failures_by_error_type(outcomes: DataFrame) -> DataFrame:
    """``error_type, n_failed`` over failed sends; a null error is its own group."""
    failed = outcomes.where(F.col("ok") == F.lit(False))
    return failed.groupBy(error_type(F.col("error")).alias("error_type")).agg(F.count(F.lit(1)).alias("n_failed"))


def delivered_vs_stored(outcomes: DataFrame, readings: DataFrame) -> DataFrame:
    """Per device: readings reported delivered against readings stored from the topic.

    ``D`` is the distinct (device_id, reading_time) with ``ok`` true; ``S``
    the distinct (deviceId, epoch seconds) of the resolved table.  One full
    outer join on (device, second) -- keys that spread a busy device over
    all tasks -- then one partial aggregation per device.
    """
    delivered = (
        outcomes.where(F.col("ok") == F.lit(True))
        .select(F.col("device_id").alias("deviceId"), F.col("reading_time").alias("second"))
        .distinct()
        .withColumn("d", F.lit(True))
    )
    stored = (
        readings.select("deviceId", F.col("epoch_seconds").alias("second")).distinct().withColumn("s", F.lit(True))
    )
    both = delivered.join(stored, ["deviceId", "second"], "full_outer")
    d = F.coalesce(F.col("d"), F.lit(False))
    s = F.coalesce(F.col("s"), F.lit(False))
    return both.groupBy("deviceId").agg(
        F.count_if(d).alias("n_delivered"),
        F.count_if(s).alias("n_stored"),
        F.count_if(d & ~s).alias("n_delivered_not_stored"),
        F.count_if(s & ~d).alias("n_stored_not_delivered"),
    )


def lost_readings(outcomes: DataFrame, stored: DataFrame, backfill: DataFrame) -> DataFrame:
    """Readings that no send delivered and that are not stored, and whether a logger still holds them.

    ``stored`` and ``backfill`` have ``deviceId`` and ``epoch_seconds``.
    Returns ``deviceId, reading_time, n_attempts, last_error, in_backfill``.
    All three sides meet on (device, second), which spreads a busy device.
    """
    sends = outcomes.groupBy(F.col("device_id").alias("deviceId"), "reading_time").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max_by("error", F.struct("attempted_at", "attempt_id")).alias("last_error"),
        F.count_if(F.col("ok")).alias("delivered"))
    key = ["deviceId", "reading_time"]
    known, held = (df.select("deviceId", F.col("epoch_seconds").alias("reading_time")) for df in (stored, backfill))
    lost = sends.where("delivered = 0").join(known, key, "left_anti")
    return lost.join(held.distinct().withColumn("held", F.lit(True)), key, "left").select(
        *key, "n_attempts", "last_error", F.coalesce("held", F.lit(False)).alias("in_backfill"))
