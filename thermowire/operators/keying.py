"""Time text, day and row key of a reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowire.functions import day_of, row_key, time_text


def format_epoch(df: DataFrame, column: str = "time", zone: str = "UTC",
                 keep_seconds: str | None = "epoch_seconds") -> DataFrame:
    """Replace epoch seconds in ``column`` by ISO-8601 text in ``zone``.

    ``1542672000`` becomes ``2018-11-20T00:00:00Z`` in UTC.  The raw seconds
    are kept as ``keep_seconds`` unless that is ``None``.
    """
    seconds = F.col(column)
    out = df
    if keep_seconds:
        out = out.withColumn(keep_seconds, seconds)
    return out.withColumn(column, time_text(seconds, zone))


def truncate_day(df: DataFrame, column: str = "time", out: str = "day") -> DataFrame:
    """Derive the calendar day written in the time text (its first ten characters)."""
    return df.withColumn(out, F.to_date(F.substring(F.col(column), 1, 10)))


def add_row_key(df: DataFrame, device: str = "deviceId", time: str = "time", sep: str = "_",
                out: str = "id") -> DataFrame:
    """Add the deterministic key: upper-case hex MD5 of ``device + sep + time``."""
    return df.withColumn(out, row_key(F.col(device), F.col(time), sep))


def key_readings(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``time`` text, ``day`` and ``id`` to readings holding epoch seconds in ``time``.

    The raw seconds move to ``epoch_seconds``.  ``day`` is computed from the
    same instant as the text, so it always equals the date written there.
    """
    seconds = F.col("time")
    return df.select(
        "*",
        seconds.alias("epoch_seconds"),
        day_of(seconds, zone).alias("day"),
    ).withColumn("time", time_text(seconds, zone)).withColumn("id", row_key(F.col("deviceId"), F.col("time")))
