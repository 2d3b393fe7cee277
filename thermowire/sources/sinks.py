"""Writing readings out: to the topic, and to external keyed stores."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterable, Mapping
from typing import Any, Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from thermowire.functions import envelope_json, wall_clock_seconds
from thermowire.operators.cells import key_range
from thermowire.schema import ENVELOPE_SCHEMA, TOPIC
from thermowire.sources.workspace import path_exists

MESSAGE_COLUMNS = ("key", "value", "topic")


def encode_envelope(readings: DataFrame, seconds: str = "time", pretty: bool = False) -> DataFrame:
    """Flat readings (``deviceId, latitude, longitude, temperature`` and epoch ``seconds``) as envelope JSON text.

    Adds ``json``.  ``pretty`` indents the text, for people to read; the wire
    form is compact.  A timestamp ``seconds`` column is converted with
    ``unix_seconds``.
    """
    sec = F.col(seconds)
    kind = dict(readings.dtypes)[seconds]
    if kind == "timestamp":
        sec = F.unix_seconds(sec)
    elif kind == "timestamp_ntz":
        sec = wall_clock_seconds(sec)
    text = envelope_json(F.col("deviceId"), F.col("latitude"), F.col("longitude"), F.col("temperature"), sec)
    if pretty:
        text = F.to_json(F.from_json(text, ENVELOPE_SCHEMA), {"pretty": "true"})
    return readings.withColumn("json", text)


def readings_to_messages(readings: DataFrame, topic: str = TOPIC, seconds: str = "time") -> DataFrame:
    """Readings with no null field as keyless topic messages ``key, value, topic``."""
    complete = readings.where(
        F.col("deviceId").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("temperature").isNotNull()
        & F.col(seconds).isNotNull()
    )
    encoded = encode_envelope(complete, seconds)
    return encoded.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("json"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def text_to_messages(df: DataFrame, column: str = "json", topic: str = TOPIC) -> DataFrame:
    """Stored raw message text as keyless topic messages, bytes unchanged."""
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(column), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def as_topic_records(messages: DataFrame, first_offset: int = 0, publisher: int | None = None) -> DataFrame:
    """``key, value, topic`` messages with the rest of a topic record, as a broker would assign it.

    ``partition`` is the writing task, or the number of a ``publisher`` with
    a partition of its own; ``offset`` increases within it from
    ``first_offset`` on, and ``timestamp`` is the time of publishing, so records published later win
    when they are ingested after earlier ones.
    """
    return messages.select(
        *MESSAGE_COLUMNS,
        (F.spark_partition_id() if publisher is None else F.lit(publisher)).alias("partition"),
        (F.monotonically_increasing_id() + F.lit(first_offset).cast("long")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def next_offset(spark: SparkSession, path: str, format: str = "parquet", before_batch: int | None = None) -> int:
    """The first offset after all that the topic files at ``path`` hold; ``before_batch`` leaves out later batches."""
    if not path_exists(spark, path):
        return 0
    records = spark.read.format(format).schema("offset long, batch long" if before_batch is not None else "offset long").load(path)
    if before_batch is not None:
        records = records.where(F.col("batch") < before_batch)
    last = records.agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def publish_messages(messages: DataFrame, path_or_servers: str, format: str = "parquet",
                     options: Mapping[str, str] | None = None) -> None:
    """Write ``key, value, topic`` messages to a broker, or offline to files of topic records.

    With ``format="kafka"`` the argument is the bootstrap servers and each
    row goes to the topic in its ``topic`` column.  Offline files also get
    ``partition``, ``offset``, ``timestamp`` and ``timestampType`` (see
    :func:`as_topic_records`), so the topic reader can ingest them again.
    """
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("kafka.bootstrap.servers", path_or_servers)
        messages.select(*MESSAGE_COLUMNS).write.format("kafka").options(**opts).save()
        return
    first = next_offset(messages.sparkSession, path_or_servers, format)
    as_topic_records(messages, first).write.mode("append").format(format).options(**opts).save(path_or_servers)


def write_sorted_ranges(rows: DataFrame, path: str, ranges: int, as_cells: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write cells (``id, family, qualifier, value``) for a bulk load: one file for each range of ids, sorted as the store keeps them.

    Each range goes to a task of its own, which writes the folder
    ``range_no=<n>``; the files in order of ``range_no`` hold all cells in
    ascending order.  More ranges make smaller files and tasks.  ``rows`` are
    cells, or rows with an ``id`` that ``as_cells`` turns into cells once they
    are in their range, so that an id is sent there once and not with each cell.
    """
    range_no = key_range(F.col("id"), ranges)
    placed = rows.repartitionById(ranges, range_no)
    cells = (placed if as_cells is None else as_cells(placed)).withColumn("range_no", range_no)
    cells.sortWithinPartitions("range_no", "id", "family", "qualifier").write.partitionBy("range_no").parquet(path)


class Connection(Protocol):
    """A client connection to a keyed store."""

    def put(self, record: Any) -> None: ...

    def close(self) -> None: ...


def write_with_mapper(df: DataFrame, connect: Callable[[int, int], Connection],
                      to_record: Callable[[Row], Any], batch_id: int = 0) -> None:
    """Send every row to an external store through a user's row-to-record function.

    One connection per partition (and batch): ``connect(partition_id,
    batch_id)`` is called on the executor, every row is mapped with
    ``to_record`` and put, and the connection is closed afterwards, also on
    error.  Any I/O error fails the task, so Spark retries it; the store
    must treat a put of the same record as an overwrite.
    """

    # Ship this module's helpers (the store stand-in, the put mapper) by
    # value, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(rows: Iterable[Row]) -> None:
        from pyspark import TaskContext

        conn = connect(TaskContext.get().partitionId(), batch_id)
        try:
            for row in rows:
                conn.put(to_record(row))
        finally:
            conn.close()

    df.foreachPartition(run)


class RecordWriter:
    """``writeStream.foreach`` writer: one connection per partition and epoch."""

    def __init__(self, connect: Callable[[int, int], Connection], to_record: Callable[[Row], Any]):
        self.connect = connect
        self.to_record = to_record
        self.conn: Connection | None = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.conn = self.connect(partition_id, epoch_id)
        return True

    def process(self, row: Row) -> None:
        self.conn.put(self.to_record(row))

    def close(self, error: BaseException | None) -> None:
        """Close the connection; Spark itself fails the task when ``error`` is set."""
        if self.conn is not None:
            self.conn.close()


def reading_to_put(row: Row) -> dict[str, Any]:
    """A resolved reading as a keyed put: row key and the six cells under ``family:qualifier``."""
    return {
        "row": row["id"],
        "cells": {
            "t:de": row["deviceId"],
            "t:te": row["temperature"],
            "t:lo": row["longitude"],
            "t:la": row["latitude"],
            "t:ts": row["time"],
            "r:json": row["json"],
        },
    }


def reading_to_versioned_put(row: Row) -> dict[str, Any]:
    """A stored row as a put whose version is its arrival order, so that an older record put later does not win."""
    version = {"micros": row["micros"], "partition": row["partition"], "offset": row["offset"]}
    return reading_to_put(row) | {"version": version}


class JsonLinesStore:
    """A keyed store kept as JSON-lines files, one file per partition and batch.

    Stands in for a wide-column store where none is reachable.  ``root``
    may be any URI pyarrow's file systems understand (a shared mount, HDFS,
    object storage), so executors on any host can write to it.
    """

    def __init__(self, root: str, partition_id: int, batch_id: int):
        from pyarrow import fs

        if root.startswith("file:"):
            filesystem, base = fs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
        elif "://" in root:
            filesystem, base = fs.FileSystem.from_uri(root)
        else:
            filesystem, base = fs.LocalFileSystem(), root
        filesystem.create_dir(base, recursive=True)
        self._stream = filesystem.open_output_stream(f"{base}/part-{batch_id:06d}-{partition_id:06d}.jsonl")

    def put(self, record: Any) -> None:
        self._stream.write((json.dumps(record, ensure_ascii=False) + "\n").encode("utf-8"))

    def close(self) -> None:
        self._stream.close()

    @staticmethod
    def connector(root: str) -> Callable[[int, int], JsonLinesStore]:
        return lambda partition_id, batch_id: JsonLinesStore(root, partition_id, batch_id)
