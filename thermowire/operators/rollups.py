"""Per-device and per-day questions over resolved readings.

Every function takes the resolved table (one row per id, as returned by
``ingest_messages`` or ``read_mapped_table``).  All are aggregations with a
partial (map-side) step, so a device holding a third of all rows sends one
partial row per task through the shuffle, never its raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermowire.functions import hour_start, time_text


def _as_date(day: str | dt.date):
    return F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(day))


def filter_day(readings: DataFrame, day: str | dt.date) -> DataFrame:
    """Readings of one calendar day (the date written in the time text), 00:00:00 to 23:59:59."""
    return readings.where(F.col("day") == _as_date(day))


def max_per_device(readings: DataFrame) -> DataFrame:
    """``deviceId, max_temperature``: highest stored temperature per device."""
    return readings.groupBy("deviceId").agg(F.max("temperature").alias("max_temperature"))


def count_per_device(readings: DataFrame) -> DataFrame:
    """``deviceId, n_readings``: stored rows per device, i.e. its distinct seconds."""
    return readings.groupBy("deviceId").agg(F.count(F.lit(1)).alias("n_readings"))


def max_per_device_on_day(readings: DataFrame, day: str | dt.date) -> DataFrame:
    """:func:`max_per_device` over one day; a device silent that day has no row."""
    return max_per_device(filter_day(readings, day))


def count_per_device_on_day(readings: DataFrame, day: str | dt.date) -> DataFrame:
    """:func:`count_per_device` over one day."""
    return count_per_device(filter_day(readings, day))


def max_per_device_per_day(readings: DataFrame) -> DataFrame:
    """``deviceId, day, max_temperature`` for every day a device reported."""
    return readings.groupBy("deviceId", "day").agg(F.max("temperature").alias("max_temperature"))


def count_per_device_per_day(readings: DataFrame) -> DataFrame:
    """``deviceId, day, n_readings`` for every day a device reported."""
    return readings.groupBy("deviceId", "day").agg(F.count(F.lit(1)).alias("n_readings"))


def readings_per_day(readings: DataFrame) -> DataFrame:
    """``day, n_readings, n_devices``: size of each day partition."""
    return readings.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("deviceId").alias("n_devices"),
    )


def hourly_max_per_device(readings: DataFrame) -> DataFrame:
    """``deviceId, hour, max_temperature, n_readings`` per UTC hour."""
    return readings.groupBy("deviceId", hour_start(F.col("epoch_seconds")).alias("hour")).agg(
        F.max("temperature").alias("max_temperature"),
        F.count(F.lit(1)).alias("n_readings"),
    )


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def readings_in_range(readings: DataFrame, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """Readings whose event time ``t`` satisfies ``start <= t < end`` (instants, UTC).

    A redundant filter on ``day`` lets a stored table prune partitions.
    """
    lo = _to_utc(start)
    hi = _to_utc(end)
    # Readings have whole seconds: both bounds round up.
    lo_s, hi_s = (-((_EPOCH - t) // dt.timedelta(seconds=1)) for t in (lo, hi))
    day_lo = lo.date()
    day_hi = (hi - dt.timedelta(microseconds=1)).date()
    return readings.where(
        F.col("day").between(F.lit(day_lo - dt.timedelta(days=1)), F.lit(day_hi + dt.timedelta(days=1)))
        & (F.col("epoch_seconds") >= F.lit(lo_s))
        & (F.col("epoch_seconds") < F.lit(hi_s))
    )


def _to_utc(value: str | dt.datetime) -> dt.datetime:
    moment = dt.datetime.fromisoformat(value.replace("Z", "+00:00")) if isinstance(value, str) else value
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def latest_per_device(readings: DataFrame) -> DataFrame:
    """Each device's reading with the greatest event time.

    An aggregation (``max_by``) rather than a window over ``deviceId``, so a
    busy device is reduced map-side instead of landing in one task.
    """
    latest = F.max_by(
        F.struct("time", "temperature", "latitude", "longitude", "id"), F.col("epoch_seconds")
    ).alias("r")
    return readings.groupBy("deviceId").agg(latest).select(
        "deviceId", "r.time", "r.temperature", "r.latitude", "r.longitude", "r.id"
    )


def first_last_seen(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """``deviceId, first_time, last_time, n_days``.

    Aggregates epoch seconds (a fixed-width hash aggregation) and writes
    the time text once per device, in the table's ``zone``.
    """
    per_device = readings.groupBy("deviceId").agg(
        F.min("epoch_seconds").alias("first_s"),
        F.max("epoch_seconds").alias("last_s"),
        F.count_distinct("day").alias("n_days"),
    )
    return per_device.select(
        "deviceId",
        time_text(F.col("first_s"), zone).alias("first_time"),
        time_text(F.col("last_s"), zone).alias("last_time"),
        "n_days",
    )


def top_devices(readings: DataFrame, k: int = 10) -> DataFrame:
    """``rank, deviceId, n_readings``: the ``k`` devices with most readings.

    Ties go to the smaller id in UTF-8 byte order.  ``orderBy().limit()``
    plans as a per-task top-k followed by one small merge.
    """
    counts = count_per_device(readings)
    top = counts.orderBy(F.col("n_readings").desc(), F.col("deviceId").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_readings").desc(), F.col("deviceId").asc()))
    return top.select(rank.cast("int").alias("rank"), "deviceId", "n_readings")


def silent_on_day(readings: DataFrame, day: str | dt.date, zone: str = "UTC") -> DataFrame:
    """Devices with readings but none on ``day``; ``last_time_before`` is their last time before it."""
    d = _as_date(day)
    per_device = readings.groupBy("deviceId").agg(
        F.max(F.when(F.col("day") == d, F.lit(1)).otherwise(F.lit(0))).alias("on_day"),
        F.max(F.when(F.col("day") < d, F.col("epoch_seconds"))).alias("last_before_s"),
    )
    return per_device.where(F.col("on_day") == 0).select(
        "deviceId", time_text(F.col("last_before_s"), zone).alias("last_time_before")
    )


def location_changes(readings: DataFrame) -> DataFrame:
    """``deviceId, n_locations`` for devices reporting two or more exact (latitude, longitude) texts."""
    pairs = readings.groupBy("deviceId", "latitude", "longitude").agg(F.lit(1).alias("_one"))
    return (
        pairs.groupBy("deviceId")
        .agg(F.count(F.lit(1)).alias("n_locations"))
        .where(F.col("n_locations") >= 2)
    )


def coverage_per_device(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """``deviceId, first_time, last_time, n_readings, missing_seconds, longest_gap_seconds``.

    Gaps are found between consecutive stored seconds.  The window runs per
    (device, day), which holds at most 86,400 rows at one reading a second,
    so no task ever sorts a whole busy device.  Gaps that cross midnight are
    then found on the small per-(device, day) summary.
    """
    within = Window.partitionBy("deviceId", "day").orderBy("epoch_seconds")
    gaps = readings.select(
        "deviceId",
        "day",
        "epoch_seconds",
        (F.col("epoch_seconds") - F.lag("epoch_seconds").over(within) - 1).alias("gap"),
    )
    per_day = gaps.groupBy("deviceId", "day").agg(
        F.min("epoch_seconds").alias("first_s"),
        F.max("epoch_seconds").alias("last_s"),
        F.count(F.lit(1)).alias("n"),
        F.max("gap").alias("gap_within"),
    )
    across = Window.partitionBy("deviceId").orderBy("day")
    per_day = per_day.withColumn("gap_across", F.col("first_s") - F.lag("last_s").over(across) - 1)
    summary = per_day.groupBy("deviceId").agg(
        F.sum("n").alias("n_readings"),
        F.min("first_s").alias("first_s"),
        F.max("last_s").alias("last_s"),
        F.max(F.greatest(F.coalesce("gap_within", F.lit(0)), F.coalesce("gap_across", F.lit(0)))).alias(
            "longest_gap_seconds"
        ),
    )
    return summary.select(
        "deviceId",
        time_text(F.col("first_s"), zone).alias("first_time"),
        time_text(F.col("last_s"), zone).alias("last_time"),
        F.col("n_readings").cast("long").alias("n_readings"),
        (F.col("last_s") - F.col("first_s") + 1 - F.col("n_readings")).cast("long").alias("missing_seconds"),
        F.col("longest_gap_seconds").cast("long").alias("longest_gap_seconds"),
    )


def daily_summary_per_device(readings: DataFrame) -> DataFrame:
    """``deviceId, day, n_readings, min_temperature, avg_temperature, max_temperature``."""
    return readings.groupBy("deviceId", "day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temperature").alias("min_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def off_globe_locations(readings: DataFrame) -> DataFrame:
    """``deviceId, latitude, longitude, n_readings`` for stored locations off the globe.

    Coordinates are kept as sent; this report lists the (device, location)
    pairs whose text is not a number, or whose latitude lies outside
    [-90, 90] or longitude outside [-180, 180], so they can be corrected at
    the source.
    """
    lat = F.col("latitude").try_cast("double")
    lon = F.col("longitude").try_cast("double")
    off = lat.isNull() | lon.isNull() | (F.abs(lat) > 90) | (F.abs(lon) > 180)
    return (
        readings.where(off)
        .groupBy("deviceId", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )


def excursions_above(readings: DataFrame, limit: int, zone: str = "UTC") -> DataFrame:
    """Episodes in which a device stayed above ``limit``: one row per longest run of readings above it.

    Returns ``deviceId, start_time, end_time, n_readings, peak_temperature,
    peak_time``; ``peak_time`` is that of the earliest reading at the peak.  A
    stretch without readings does not end an episode.  Runs are found per
    (device, day), so no task sorts a whole busy device.  Only the first and
    last run of each day are then joined across midnight.
    """
    within = Window.partitionBy("deviceId", "day")
    above = F.col("temperature") > limit
    ends = F.when(above, 0).otherwise(1)
    placed = readings.select(
        "deviceId", "day", "epoch_seconds", "temperature",
        F.sum(ends).over(within.orderBy("epoch_seconds")).alias("run"), F.sum(ends).over(within).alias("last_run"))
    runs = placed.groupBy("deviceId", "day", "run", "last_run").agg(
        F.min(F.when(above, F.col("epoch_seconds"))).alias("start_s"),
        F.max(F.when(above, F.col("epoch_seconds"))).alias("end_s"),
        F.count_if(above).alias("n"),
        F.max(F.when(above, F.struct("temperature", (-F.col("epoch_seconds")).alias("before")))).alias("peak"),
    )
    at_edge = (F.col("run") == 0) | (F.col("run") == F.col("last_run"))
    # Days with a reading at or below the limit part the episodes on either side; the last run of a day comes after its parting.
    parts = F.when((F.col("run") > 0) & (F.col("run") == F.col("last_run")), 1).otherwise(0)
    across = Window.partitionBy("deviceId").orderBy("day", "run")
    figures = ["deviceId", "start_s", "end_s", "n", "peak"]
    edges = runs.where(at_edge).withColumn("episode", F.sum(parts).over(across)).where("n > 0").groupBy("deviceId", "episode").agg(
        F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"), F.sum("n").alias("n"), F.max("peak").alias("peak"))
    episodes = runs.where(~at_edge & (F.col("n") > 0)).select(*figures).unionByName(edges.select(*figures))
    return episodes.select(
        "deviceId",
        time_text(F.col("start_s"), zone).alias("start_time"),
        time_text(F.col("end_s"), zone).alias("end_time"),
        F.col("n").cast("long").alias("n_readings"),
        F.col("peak.temperature").alias("peak_temperature"),
        time_text(-F.col("peak.before"), zone).alias("peak_time"),
    )


def hourly_series(readings: DataFrame) -> DataFrame:
    """Every device's temperature at each full UTC hour from its first to its last reading, by linear interpolation.

    Returns ``deviceId, hour, temperature, gap_seconds``; ``gap_seconds`` is the
    time between the two readings around the hour, 0 where one stands exactly
    there.  First, each (device, hour) is reduced to its first and last
    reading; only these small summaries are put in order per device.
    """
    hour = F.floor(F.col("epoch_seconds") / 3600)
    point = F.struct(F.col("epoch_seconds").alias("s"), F.col("temperature").alias("t"))
    per_hour = readings.groupBy("deviceId", hour.alias("h")).agg(F.min(point).alias("first"), F.max(point).alias("last"))
    ordered = Window.partitionBy("deviceId").orderBy("h")
    steps = per_hour.select("deviceId", "h", F.col("first").alias("b"), F.lag("last").over(ordered).alias("a"), F.lag("h").over(ordered).alias("h_before"))
    exact = F.col("b.s") == F.col("h") * 3600
    # The hours after the reading before, up to this one; a first reading counts only if it stands on the hour.
    # They are made in pieces of a thousand, since a gap may last for centuries.
    after = F.when(F.col("a").isNotNull(), F.col("h_before") + 1).when(exact, F.col("h"))
    pieces = steps.where(after.isNotNull()).select("*", F.explode(F.sequence(after, F.col("h"), F.lit(1000).cast("long"))).alias("from"))
    hours = F.sequence("from", F.least(F.col("from") + 999, F.col("h")))
    grid = pieces.select("deviceId", "a", "b", F.explode(hours).alias("h")).withColumn("s", F.col("h") * 3600)
    share = (F.col("s") - F.col("a.s")) / (F.col("b.s") - F.col("a.s"))
    on_hour = F.col("s") == F.col("b.s")
    return grid.select(
        "deviceId",
        F.timestamp_seconds("s").alias("hour"),
        F.when(on_hour, F.col("b.t").cast("double")).otherwise(
            F.col("a.t") + share * (F.col("b.t").cast("double") - F.col("a.t"))).alias("temperature"),
        F.when(on_hour, F.lit(0)).otherwise(F.col("b.s") - F.col("a.s")).cast("long").alias("gap_seconds"),
    )
