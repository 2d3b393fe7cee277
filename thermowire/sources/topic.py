"""Reading the topic, as a stream or as a bounded batch.

``format="kafka"`` subscribes to a broker; any file format (``parquet`` by
default) reads files that hold the Kafka source's columns, which is how
topic data is replayed offline.  The schema is fixed, never inferred.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.schema import TOPIC_SCHEMA


def _check_kafka(options: Mapping[str, str]) -> None:
    for required in ("kafka.bootstrap.servers", "subscribe"):
        if not options.get(required):
            raise ValueError(f"option {required!r} is required to read a topic")


def read_topic(spark: SparkSession, path_or_topic: str, format: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Bounded read of topic records (``key, value, topic, partition, offset, timestamp, timestampType``)."""
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("subscribe", path_or_topic)
        opts.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        _check_kafka(opts)
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.format(format).schema(TOPIC_SCHEMA).options(**opts).load(path_or_topic)


def read_topic_stream(spark: SparkSession, path_or_topic: str, format: str = "parquet",
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """Unbounded read of topic records, for Structured Streaming jobs.

    For Kafka, ``minPartitions`` defaults to the cluster's cores so that a
    topic with few partitions is still parsed by every core.
    """
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("subscribe", path_or_topic)
        opts.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        _check_kafka(opts)
        return spark.readStream.format("kafka").options(**opts).load()
    return spark.readStream.format(format).schema(TOPIC_SCHEMA).options(**opts).load(path_or_topic)


def starting_offsets_filter(start: Mapping[int, int] | int) -> Column:
    """Predicate keeping records at or after per-partition starting offsets.

    ``start`` is one offset for every partition or a mapping from partition
    to offset; partitions missing from the mapping are read from offset 0.
    """
    if isinstance(start, int):
        return F.col("offset") >= F.lit(start)
    cond = None
    for partition, offset in sorted(start.items()):
        clause = (F.col("partition") == partition) & (F.col("offset") >= offset)
        cond = clause if cond is None else cond | clause
    known = F.col("partition").isin(list(start))
    return (cond if cond is not None else F.lit(False)) | ~known


def kafka_starting_offsets(topic: str, start: Mapping[int, int]) -> str:
    """The ``startingOffsets`` JSON of Spark's Kafka source for per-partition offsets."""
    inner = ",".join(f'"{p}":{o}' for p, o in sorted(start.items()))
    return f'{{"{topic}":{{{inner}}}}}'


def read_topic_since(spark: SparkSession, path_or_topic: str, start: Mapping[int, int] | int,
                     format: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Topic records from given offsets on, as a restart from committed positions.

    For Kafka the offsets become ``startingOffsets``; for offline files they
    are a filter that Parquet can push into the scan.
    """
    if format == "kafka":
        if isinstance(start, int):
            raise ValueError("Kafka starting offsets need the partitions: pass a mapping")
        opts = dict(options or {})
        opts["startingOffsets"] = kafka_starting_offsets(path_or_topic, start)
        return read_topic(spark, path_or_topic, format, opts)
    records = spark.read.format(format).schema(TOPIC_SCHEMA).options(**dict(options or {})).load(path_or_topic)
    return records.where(starting_offsets_filter(start))
