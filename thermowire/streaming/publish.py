"""Publishing a stream of flat readings to the topic."""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from thermowire.schema import TOPIC
from thermowire.sources.sinks import MESSAGE_COLUMNS, as_topic_records, next_offset, readings_to_messages


def publish_stream(readings: DataFrame, path_or_servers: str, checkpoint: str, format: str = "parquet",
                   options: Mapping[str, str] | None = None, topic: str = TOPIC,
                   trigger: str | None = "1 second") -> StreamingQuery:
    """Publish complete readings as keyless envelope messages, continuously.

    To Kafka with ``format="kafka"`` (the argument is the bootstrap
    servers).  Offline, each micro-batch becomes files of topic records
    (``key, value, topic`` plus partition, offset and publishing time) in
    its own ``batch=<id>`` folder, written in overwrite mode: a batch that
    runs again after a failure replaces its own files, so a restart on the
    same checkpoint neither drops nor repeats a message.  Each checkpoint has
    a folder and a topic partition of its own, so publishers share a topic.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    opts = dict(options or {})
    messages = readings_to_messages(readings, topic).select(*MESSAGE_COLUMNS)
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if format == "kafka":
        writer = writer.options(**opts).format("kafka").option("kafka.bootstrap.servers", path_or_servers)
    else:
        publisher = zlib.crc32(checkpoint.rstrip("/").encode()) >> 1
        root = f"{path_or_servers.rstrip('/')}/publisher={publisher}"

        def write(batch: DataFrame, batch_id: int) -> None:
            first = next_offset(batch.sparkSession, root, format, before_batch=batch_id)
            records = as_topic_records(batch, first, publisher)
            records.write.mode("overwrite").format(format).options(**opts).save(f"{root}/batch={batch_id}")

        writer = writer.foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()
