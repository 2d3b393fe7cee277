"""Bring readings of a keyed store, and of devices under other spellings, into the reading table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowire.operators.decode import parse_messages
from thermowire.operators.ingest import STORED_COLUMNS
from thermowire.operators.keying import key_readings
from thermowire.operators.resolve import latest_per_key
from thermowire.operators.validate import with_reason
from thermowire.schema import RAW_COLUMNS, RAW_FAMILY

#: Partition number of store rows: at equal times they come before any topic record.
FROM_STORE = -1


def checked_store_rows(cells: DataFrame) -> DataFrame:
    """The newest raw message of every ``row_key``, parsed, with ``reason`` where it cannot become a reading.

    A message counts as written at its cell's version.  A row without a raw
    message fails for its ``data``.
    """
    raw = (F.col("family") == RAW_FAMILY) & (F.col("qualifier") == RAW_COLUMNS[0])
    version = F.when(raw, F.col("version"))
    messages = cells.groupBy("row_key").agg(F.max_by("value", version).alias("value"), F.timestamp_millis(F.max(version)).alias("timestamp"))
    return with_reason(parse_messages(messages, keep=("row_key", "timestamp")))


def store_readings(checked: DataFrame, zone: str = "UTC") -> DataFrame:
    """Accepted rows of :func:`checked_store_rows` as stored-table rows, the last written for each id.

    Ids are computed anew, so rows keyed in another zone or case meet under
    their right id; of rows written at the same time the greatest key wins.
    """
    keyed = key_readings(checked.where(F.col("reason").isNull()), zone)
    winners = latest_per_key(keyed, ["day", "id"], ["timestamp", "row_key"])
    return winners.withColumns({
        "partition": F.lit(FROM_STORE), "offset": F.lit(0).cast("long"), "reading_no": F.lit(None).cast("long")}).select(*STORED_COLUMNS)


def device_aliases(backfill: DataFrame, readings: DataFrame) -> DataFrame:
    """``backfill_device_id, topic_device_id, n_readings``: devices of a backfill that a table knows under another spelling.

    Two ids are one device if they differ only in letter case and in spaces,
    tabs and line breaks around them, and if both report one and the same
    location.  ``n_readings`` counts the backfill's readings there.  Only
    distinct places of devices are joined, so a device with many readings
    weighs no more than others.
    """
    place = [F.lower(F.btrim("deviceId", F.lit(" \t\r\n"))).alias("folded"), "latitude", "longitude"]
    ours = readings.select(F.col("deviceId").alias("topic_device_id"), *place).distinct()
    theirs = backfill.groupBy(F.col("deviceId").alias("backfill_device_id"), *place).agg(F.count(F.lit(1)).alias("n"))
    pairs = theirs.join(ours, ["folded", "latitude", "longitude"]).where("backfill_device_id <> topic_device_id")
    return pairs.groupBy("backfill_device_id", "topic_device_id").agg(F.sum("n").alias("n_readings"))
