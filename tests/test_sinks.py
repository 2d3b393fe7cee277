"""Sinks: one connection per partition, closed also on error; families; pretty envelopes."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F


from thermowire.operators.families import rename_columns, split_families
from thermowire.sources.sinks import JsonLinesStore, encode_envelope, reading_to_put, write_with_mapper

COLS = "id string, deviceId string, temperature int, longitude string, latitude string, time string, json string"


class FileLog:
    """A made-up store connection that records its life cycle in a folder."""

    def __init__(self, folder, partition_id, batch_id, fail_on=None):
        self.path = os.path.join(folder, f"{batch_id}-{partition_id}")
        self.fail_on = fail_on
        self.records = []
        with open(self.path + ".open", "w"):
            pass

    def put(self, record):
        if record["row"] == self.fail_on:
            raise OSError("store unavailable")
        self.records.append(record)

    def close(self):
        with open(self.path + ".closed", "w") as fh:
            json.dump(self.records, fh)


def _table(spark, n=6):
    return spark.createDataFrame(
        [(f"K{i}", "d", i, "1", "2", f"2025-06-01T00:00:0{i}Z", "{}") for i in range(n)], COLS).repartition(3)


def test_one_connection_per_partition(spark, scratch):
    write_with_mapper(_table(spark), lambda p, b: FileLog(scratch, p, b), reading_to_put, batch_id=7)
    names = sorted(os.listdir(scratch))
    opened = [n for n in names if n.endswith(".open")]
    closed = [n for n in names if n.endswith(".closed")]
    assert len(opened) == len(closed) == 3 and all(n.startswith("7-") for n in opened)
    puts = [r for n in closed for r in json.load(open(os.path.join(scratch, n)))]
    assert sorted(r["row"] for r in puts) == [f"K{i}" for i in range(6)]
    assert puts[0]["cells"]["t:te"] == int(puts[0]["row"][1:])


def test_connection_closes_when_a_put_fails(spark, scratch):
    with pytest.raises(Exception, match="store unavailable"):
        write_with_mapper(_table(spark, 2).coalesce(1), lambda p, b: FileLog(scratch, p, b, fail_on="K1"), reading_to_put)
    names = os.listdir(scratch)
    assert any(n.endswith(".closed") for n in names)


def test_json_lines_store(spark, scratch):
    write_with_mapper(_table(spark), JsonLinesStore.connector("file:" + scratch + "/store"), reading_to_put)
    back = spark.read.json(scratch + "/store")
    assert back.count() == 6


def test_split_families(spark):
    df = rename_columns(spark.createDataFrame([("K", "d", 1, "lo", "la", "t", "{}")], COLS))
    fam = split_families(df)
    assert fam["t"].columns == ["id", "de", "te", "lo", "la", "ts"] and fam["r"].columns == ["id", "json"]


def test_pretty_envelope(spark):
    df = spark.createDataFrame([("d", "1", "2", 5, 1748736000)], "deviceId string, latitude string, longitude string, temperature int, time bigint")
    text = encode_envelope(df, pretty=True).first().json
    assert "\n" in text and json.loads(text) == {"data": {"deviceId": "d", "location": {"latitude": "1", "longitude": "2"},
                                                       "temperature": 5, "time": 1748736000}}
    ts = df.withColumn("time", F.timestamp_seconds("time"))
    assert json.loads(encode_envelope(ts).first().json)["data"]["time"] == 1748736000


def test_published_readings_ingest_back(spark, sf001, scratch):
    from thermowire.operators.backfill import ingest_backfill
    from thermowire.operators.ingest import ingest_messages
    from thermowire.schema import BACKFILL_SCHEMA
    from thermowire.sources.sinks import publish_messages, readings_to_messages
    from thermowire.sources.topic import read_topic

    backfill = spark.read.schema(BACKFILL_SCHEMA).parquet(f"{sf001}/backfill_readings.parquet")
    publish_messages(readings_to_messages(backfill), f"{scratch}/topic")
    records = read_topic(spark, f"{scratch}/topic")
    assert records.where("partition IS NULL OR offset IS NULL OR timestamp IS NULL").count() == 0
    again = ingest_messages(records).select("id", "deviceId", "time", "day").collect()
    direct = ingest_backfill(backfill).select("id", "deviceId", "time", "day").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, direct))


def test_published_records_never_share_a_position(spark, scratch):
    from thermowire.schema import BACKFILL_SCHEMA
    from thermowire.sources.sinks import publish_messages, readings_to_messages
    from thermowire.streaming.ingest import run_to_end
    from thermowire.streaming.publish import publish_stream

    # made-up readings, published by two batch runs and two streams
    readings = spark.createDataFrame([(k, f"d{k}", "1", "2", k, 1748736000) for k in range(6)], BACKFILL_SCHEMA)
    for _ in range(2):
        publish_messages(readings_to_messages(readings), f"{scratch}/batches")
    readings.repartition(3).write.parquet(f"{scratch}/in")
    for name in ("one", "two"):
        stream = spark.readStream.schema(BACKFILL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        run_to_end(publish_stream(stream, f"{scratch}/streams", f"{scratch}/{name}", trigger=None))
    for topic in ("batches", "streams"):
        published = spark.read.parquet(f"{scratch}/{topic}")
        assert published.count() == published.select("partition", "offset").distinct().count() == 12
