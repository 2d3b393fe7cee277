"""Scoring stored readings by how unusual they are for their device.

Each device's normal behaviour is learnt from its own stored readings: the
mean and standard deviation of temperature for every hour of the day (UTC).
The device's whole day counts as some more readings of each hour, so an hour
with few readings leans on it.  The score is the distance from the mean in
standard deviations.

The profiles come from one partial aggregation of count, sum and sum of
squares per (device, hour of day), so a busy device is reduced map-side;
the device profile is derived exactly from those sums.  The profile table
(at most 24 rows per device) is joined back on the device and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A reading more than this many standard deviations from its profile's mean is flagged.
Z_THRESHOLD = 3.0
# The device's whole day weighs as much as this many readings in each hour's profile.
DAY_WEIGHT = 2


def _hour_of_day(seconds: str = "epoch_seconds"):
    """The UTC hour of day of epoch seconds, without the session zone."""
    return (F.pmod(F.col(seconds), F.lit(86400)) / 3600).cast("int")


def _moments(n, s1, s2):
    mean = s1 / n
    variance = F.greatest(s2 / n - mean * mean, F.lit(0.0))
    return mean, F.sqrt(variance)


def device_profiles(readings: DataFrame, day_weight: float = DAY_WEIGHT) -> DataFrame:
    """``deviceId, hour_of_day, n, mean_temperature, stddev_temperature`` (population deviation); ``n``: the hour's readings."""
    t = F.col("temperature").cast("double")
    hourly = readings.groupBy("deviceId", _hour_of_day().alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(t).alias("s1"), F.sum(t * t).alias("s2")
    )
    whole = Window.partitionBy("deviceId")
    share = F.lit(float(day_weight)) / F.sum("n").over(whole)
    mean, deviation = _moments(
        F.col("n") + day_weight,
        F.col("s1") + share * F.sum("s1").over(whole),
        F.col("s2") + share * F.sum("s2").over(whole),
    )
    return hourly.select(
        "deviceId", "hour_of_day", "n", mean.alias("mean_temperature"), deviation.alias("stddev_temperature"))


def anomaly_scores(readings: DataFrame, threshold: float = Z_THRESHOLD, day_weight: float = DAY_WEIGHT) -> DataFrame:
    """``id, deviceId, time, temperature, mean_temperature, stddev_temperature, z_score, is_anomaly``.

    ``z_score`` is 0 when the profile's readings are all equal.
    """
    profiles = device_profiles(readings, day_weight)
    keyed = readings.select(
        "id", "deviceId", "time", "temperature",
        _hour_of_day().alias("hour_of_day"),
    )
    scored = keyed.join(profiles, ["deviceId", "hour_of_day"])
    z = F.when(
        F.col("stddev_temperature") > 0,
        (F.col("temperature") - F.col("mean_temperature")) / F.col("stddev_temperature"),
    ).otherwise(F.lit(0.0))
    return scored.select(
        "id",
        "deviceId",
        "time",
        "temperature",
        "mean_temperature",
        "stddev_temperature",
        z.alias("z_score"),
        (F.abs(z) > F.lit(threshold)).alias("is_anomaly"),
    )
