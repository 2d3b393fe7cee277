"""Flat readings exported by field loggers, merged into the reading table.

A backfill row becomes a stored reading exactly as a topic message would:
same time text, key and day, and ``json`` is the envelope the producer
would have sent.  Within the backfill the highest ``reading_no`` wins an id;
merged into the topic-built table, the backfill wins, being written last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowire.functions import envelope_json
from thermowire.operators.ingest import STORED_COLUMNS, resolve_stored
from thermowire.operators.keying import key_readings
from thermowire.operators.validate import rejection_reason
from thermowire.schema import TABLE_COLUMNS


def checked_backfill(rows: DataFrame) -> DataFrame:
    """Backfill rows with ``reason`` (null when the row can be stored).

    The reason is the first null of ``deviceId, latitude, longitude,
    temperature, time``, else ``'time'`` outside the years 0001-9999.
    Values are not otherwise checked: padded ids and sensor codes pass.
    """
    return rows.withColumn("reason", rejection_reason())


def rejected_backfill(rows: DataFrame) -> DataFrame:
    """``reading_no, reason`` of rows that cannot be stored, once per occurrence."""
    return checked_backfill(rows).where(F.col("reason").isNotNull()).select("reading_no", "reason")


#: A time after every write.
LAST = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)
#: Partition number of merged rows: at equal times they come after any topic record.
MERGED = 2**31 - 1


def backfill_stored_rows(rows: DataFrame, zone: str = "UTC", written_at: dt.datetime | None = None, merge_no: int = 0) -> DataFrame:
    """Accepted backfill rows as stored-table rows (not yet resolved per id).

    ``written_at`` and ``merge_no`` place them in the order of writes; by
    default they come after everything.
    """
    accepted = checked_backfill(rows).where(F.col("reason").isNull())
    with_json = accepted.withColumn(
        "json",
        envelope_json(F.col("deviceId"), F.col("latitude"), F.col("longitude"), F.col("temperature"), F.col("time")),
    )
    keyed = key_readings(with_json, zone)
    return keyed.select(
        *TABLE_COLUMNS,
        "epoch_seconds",
        F.lit(written_at or LAST).cast("timestamp").alias("timestamp"),
        F.lit(MERGED).alias("partition"),
        F.lit(merge_no).cast("long").alias("offset"),
        "reading_no",
    ).select(*STORED_COLUMNS)


def ingest_backfill(rows: DataFrame, zone: str = "UTC") -> DataFrame:
    """The keyed table built from backfill rows alone: one row per id, highest ``reading_no`` wins."""
    return resolve_stored(backfill_stored_rows(rows, zone)).select(*TABLE_COLUMNS, "epoch_seconds")


def merge_backfill(topic_stored: DataFrame, backfill_rows: DataFrame) -> DataFrame:
    """Topic rows, then backfill rows written later: one row per id, backfill wins where both have it."""
    merged = topic_stored.select(*STORED_COLUMNS).unionByName(backfill_stored_rows(backfill_rows))
    return resolve_stored(merged).select(*TABLE_COLUMNS, "epoch_seconds")


def backfill_conflicts(backfill: DataFrame, readings: DataFrame) -> DataFrame:
    """``id, deviceId, time, topic_temperature, backfill_temperature`` where both have an id and disagree."""
    b = backfill.select("id", F.col("temperature").alias("backfill_temperature"))
    r = readings.select("id", "deviceId", "time", F.col("temperature").alias("topic_temperature"))
    return r.join(b, "id").where(F.col("topic_temperature") != F.col("backfill_temperature")).select(
        "id", "deviceId", "time", "topic_temperature", "backfill_temperature"
    )
