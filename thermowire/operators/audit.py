"""Audits of the consumed topic and of how records became stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowire.operators.decode import parse_messages
from thermowire.operators.keying import key_readings
from thermowire.operators.validate import with_reason
from thermowire.schema import ARRIVAL_ORDER


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): record count, offset range and offsets missing from it."""
    return (
        messages.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
        .withColumn("missing_offsets", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records"))
    )


def arrival_lag_seconds(accepted: DataFrame) -> F.Column:
    """Record timestamp minus event time, in seconds with millisecond precision."""
    micros = F.unix_micros(F.col("timestamp")) - F.col("epoch_seconds") * F.lit(1_000_000)
    return (micros / F.lit(1_000_000.0)).cast("double")


def arrival_lag_per_device(accepted: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """``deviceId, n_messages, n_late, max_lag_seconds`` over accepted records (replays included)."""
    lagged = accepted.select("deviceId", arrival_lag_seconds(accepted).alias("lag"))
    return lagged.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("lag") > F.lit(late_seconds)).alias("n_late"),
        F.max("lag").alias("max_lag_seconds"),
    )


def superseded_per_device(accepted: DataFrame) -> DataFrame:
    """``deviceId, n_messages, n_readings, n_superseded, n_conflicting_ids``.

    First reduced per (device, id), which hashes a busy device over many
    tasks, then per device.  An id conflicts when its messages carry two or
    more distinct temperatures, i.e. their minimum and maximum differ.
    """
    per_id = accepted.groupBy("deviceId", "id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("temperature") != F.max("temperature")).alias("conflict"),
    )
    per_device = per_id.groupBy("deviceId").agg(
        F.sum("n").cast("long").alias("n_messages"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if("conflict").alias("n_conflicting_ids"),
    )
    return per_device.select(
        "deviceId",
        "n_messages",
        "n_readings",
        (F.col("n_messages") - F.col("n_readings")).alias("n_superseded"),
        "n_conflicting_ids",
    )


def late_arrivals_per_day(accepted: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """``day, n_messages, n_late, late_share`` per event day over accepted records (replays included)."""
    lagged = accepted.select("day", arrival_lag_seconds(accepted).alias("lag"))
    per_day = lagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("lag") > F.lit(late_seconds)).alias("n_late"),
    )
    return per_day.withColumn("late_share", F.col("n_late") / F.col("n_messages"))


def trace_records(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """What became of each topic record: ``topic, partition, offset, fate, id, stored_partition, stored_offset``.

    ``fate`` is ``rejected``, ``stored``, ``repeated`` (another record with the
    same bytes supplies the stored row) or ``replaced`` (one with other bytes
    does); the last two columns name the record that supplies the row.  Only
    digests of the payloads are shuffled.  Rejected records, which have no id,
    are spread by their place in the topic.
    """
    digests = messages.withColumn("digest", F.sha2("value", 256))
    checked = with_reason(parse_messages(digests, ("topic", *ARRIVAL_ORDER, "digest")))
    usable = checked.withColumn("time", F.when(F.col("reason").isNull(), F.col("time")))
    records = key_readings(usable, zone).select("topic", *ARRIVAL_ORDER, "digest", "id").withColumn(
        "match", F.coalesce("id", F.concat_ws("/", "partition", "offset")))
    last = records.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("match")).agg(
        F.max_by(F.struct("partition", "offset", "digest"), F.struct(*ARRIVAL_ORDER)).alias("last"))
    fate = (
        F.when(F.col("id").isNull(), "rejected")
        .when((F.col("partition") == F.col("last.partition")) & (F.col("offset") == F.col("last.offset")), "stored")
        .when(F.col("digest") == F.col("last.digest"), "repeated")
        .otherwise("replaced")
    )
    return records.join(last, "match", "left").select(
        "topic", "partition", "offset", fate.alias("fate"), "id",
        F.col("last.partition").alias("stored_partition"), F.col("last.offset").alias("stored_offset"))


def figures_to_reissue(accepted: DataFrame) -> DataFrame:
    """Daily figures that messages changed after their UTC day had ended.

    ``accepted``: every accepted record, not resolved.  Returns ``deviceId, day,
    reported_max, final_max, reported_readings, final_readings`` where the
    figures of the day's own messages differ from those of all messages.
    Both winners of an id come out of one aggregation.
    """
    order = F.struct(*ARRIVAL_ORDER)
    day_end = (F.unix_date("day").cast("long") + 1) * F.lit(86_400_000_000)
    in_time = F.when(F.unix_micros("timestamp") < day_end, order)
    per_id = accepted.groupBy("deviceId", "day", "id").agg(
        F.max_by("temperature", in_time).alias("reported"), F.max_by("temperature", order).alias("final"))
    per_day = per_id.groupBy("deviceId", "day").agg(
        F.max("reported").alias("reported_max"), F.max("final").alias("final_max"),
        F.count("reported").alias("reported_readings"), F.count("final").alias("final_readings"))
    return per_day.where(
        ~F.col("reported_max").eqNullSafe(F.col("final_max")) | (F.col("reported_readings") != F.col("final_readings")))
