"""From topic records to the keyed reading table.

The batch path and the streaming path (inside ``foreachBatch``) both use
these functions:

    records -> parse -> validate -> key (time text, day, id) -> resolve per id

Resolution keeps the accepted record greatest in ``(timestamp, partition,
offset)`` for each id; the winner does not depend on how records were
split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowire.operators.decode import parse_messages
from thermowire.operators.keying import key_readings
from thermowire.operators.resolve import latest_per_key
from thermowire.operators.validate import with_reason
from thermowire.schema import ARRIVAL_ORDER, TABLE_COLUMNS

# Columns a stored row carries besides the SQL columns: the raw seconds and
# the write order that decides which physical row of an id wins.
ORDER_COLUMNS = ARRIVAL_ORDER + ("reading_no",)
STORED_COLUMNS = TABLE_COLUMNS + ("epoch_seconds",) + ORDER_COLUMNS


def checked_messages(messages: DataFrame) -> DataFrame:
    """Parsed topic records with ``reason`` (null when the record is accepted)."""
    return with_reason(parse_messages(messages))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Records that cannot become stored readings: ``topic, partition, offset, json, reason``."""
    checked = checked_messages(messages)
    return checked.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "json", "reason")


def accepted_readings(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every accepted record, keyed, replays included (not yet resolved per id).

    Columns: the table columns, ``epoch_seconds`` and the write-order columns.
    """
    return stored_from_checked(checked_messages(messages), zone)


def stored_from_checked(checked: DataFrame, zone: str = "UTC") -> DataFrame:
    """Turn accepted rows of :func:`checked_messages` into rows of the stored table."""
    accepted = checked.where(F.col("reason").isNull()).drop("reason", "has_data")
    keyed = key_readings(accepted, zone)
    return keyed.select(
        *TABLE_COLUMNS,
        "epoch_seconds",
        *ARRIVAL_ORDER,
        F.lit(None).cast("long").alias("reading_no"),
    )


def resolve_stored(stored: DataFrame) -> DataFrame:
    """One row per id: the physical row last in write order wins.

    Partitioned by ``(day, id)`` so that a filter on ``day`` still reaches
    the scan; both columns derive from the same time text, so the result is
    the same as resolving on ``id`` alone.  Hashing on the id spreads even a
    device that sends a third of all records evenly over the tasks.
    """
    return latest_per_key(stored, ["day", "id"], ORDER_COLUMNS)


def changes_since(stored: DataFrame, since: str) -> DataFrame:
    """What a copy of the table made at ``since`` must insert or update now: ``change`` and the table columns.

    ``stored``: every accepted record, not resolved.  Old and new winner of
    an id come out of one aggregation; ids with equal rows are left out.
    """
    row, order = F.struct(*TABLE_COLUMNS), F.struct(*ORDER_COLUMNS)
    before = F.when(F.col("timestamp") < F.lit(since).cast("timestamp"), order)
    winners = stored.groupBy("id").agg(F.max_by(row, before).alias("old"), F.max_by(row, order).alias("new"))
    change = F.when(F.col("old").isNull(), F.lit("insert")).otherwise(F.lit("update"))
    return winners.where(~F.col("old").eqNullSafe(F.col("new"))).select(change.alias("change"), "new.*")


def ingest_messages(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """The keyed reading table built from topic records, one row per id.

    Columns: ``id, deviceId, temperature, longitude, latitude, time, json,
    day`` and ``epoch_seconds``.
    """
    return resolve_stored(accepted_readings(messages, zone)).select(*TABLE_COLUMNS, "epoch_seconds")
