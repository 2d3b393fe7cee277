"""Per-(device, hour) figures kept up to date while readings stream in.

A reading replaced by a later, lower value for the same second must stop
counting, so the maximum is not a monotone streaming aggregate.  Instead,
each micro-batch recomputes the figures of the (device, hour) pairs it
touched from the resolved reading table, and appends them with a number
above all that the rollup holds.  On read the highest number wins a pair.

Nothing is ever deleted or replaced, so a failure at any moment loses
nothing: the batch runs again and appends the same figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermowire.functions import hour_start
from thermowire.operators.ingest import resolve_stored
from thermowire.operators.resolve import latest_per_key
from thermowire.sources.table import read_stored
from thermowire.sources.workspace import path_exists

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("max_temperature", T.IntegerType()),
        T.StructField("n_readings", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def read_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    """The current figures: ``deviceId, hour, max_temperature, n_readings, day``, a row for each device, hour and day."""
    if not path_exists(spark, rollup_path):
        return spark.createDataFrame([], ROLLUP_SCHEMA).drop("version")
    history = spark.read.schema(ROLLUP_SCHEMA).parquet(rollup_path)
    return latest_per_key(history, ["day", "deviceId", "hour"], ["version"]).drop("version")


def next_version(spark: SparkSession, rollup_path: str) -> int:
    """A number above those of all figures in the rollup."""
    if not path_exists(spark, rollup_path):
        return 0
    last = spark.read.schema(ROLLUP_SCHEMA).parquet(rollup_path).agg(F.max("version")).first()[0]
    return 0 if last is None else last + 1


def _hourly_figures(stored: DataFrame, version: int) -> DataFrame:
    figures = resolve_stored(stored).groupBy("deviceId", "day", hour_start(F.col("epoch_seconds")).alias("hour")).agg(
        F.max("temperature").alias("max_temperature"), F.count(F.lit(1)).alias("n_readings"))
    return figures.withColumn("version", F.lit(version).cast("long")).select(*ROLLUP_SCHEMA.fieldNames())


def stored_hours(spark: SparkSession, table_path: str, hours: list[tuple[dt.date, int]]) -> DataFrame:
    """Physical rows of the reading table in the given hours: pairs of the stored day and the hour since the epoch.

    The days prune partitions, and runs of hours become ranges of seconds
    that let Parquet skip the rest of a day.
    """
    numbers = sorted({hour for _, hour in hours})
    starts = [h for h in numbers if h - 1 not in set(numbers)]
    ends = [h for h in numbers if h + 1 not in set(numbers)]
    inside = F.lit(False)
    for start, end in zip(starts, ends):
        inside |= F.col("epoch_seconds").between(start * 3600, end * 3600 + 3599)
    return read_stored(spark, table_path).where(F.col("day").isin(sorted({day for day, _ in hours})) & inside)


def refresh_rollup(spark: SparkSession, table_path: str, touched: DataFrame, rollup_path: str, version: int) -> None:
    """Recompute the figures of the touched devices and hours, and append them as ``version``.

    ``touched``: rows with ``deviceId``, ``day`` and ``epoch_seconds``.  Only
    the hours come to the driver, at most 24 for each day; the devices are
    matched by a join, which adaptive execution splits where a device is busy.
    """
    hour = F.floor(F.col("epoch_seconds") / 3600)
    pairs = touched.select("deviceId", "day", hour.alias("_hour")).distinct()
    hours = [(r["day"], r["_hour"]) for r in pairs.select("day", "_hour").distinct().collect()]
    if not hours:
        return
    stored = stored_hours(spark, table_path, hours).withColumn("_hour", hour)
    fresh = _hourly_figures(stored.join(pairs, ["deviceId", "day", "_hour"], "left_semi").drop("_hour"), version)
    fresh.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(rollup_path)


def rebuild_rollup(spark: SparkSession, table_path: str, rollup_path: str) -> None:
    """Compute the figures of a whole reading table into a new rollup, which a stream can then keep up to date."""
    fresh = _hourly_figures(read_stored(spark, table_path), -1)
    fresh.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(rollup_path)


def read_device_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    """``deviceId, max_temperature, n_readings`` over all hours of the rollup."""
    return read_rollup(spark, rollup_path).groupBy("deviceId").agg(
        F.max("max_temperature").alias("max_temperature"),
        F.sum("n_readings").cast("long").alias("n_readings"),
    )


def read_hourly_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    """``deviceId, hour, max_temperature, n_readings``: one row per device and UTC hour."""
    return read_rollup(spark, rollup_path).select("deviceId", "hour", "max_temperature", "n_readings")
