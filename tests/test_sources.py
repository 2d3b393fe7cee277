"""Topic reader options, table zone, and the streaming record writer."""

from __future__ import annotations

import json
import os

import pytest

from tests.helpers import envelope, messages_df, rows
from thermowire.sources.ingest_target import IngestTarget, write_ingest
from thermowire.sources.sinks import JsonLinesStore, RecordWriter, reading_to_put
from thermowire.sources.topic import kafka_starting_offsets, read_topic_since, starting_offsets_filter

COLS = "id string, deviceId string, temperature int, longitude string, latitude string, time string, json string"


def test_starting_offsets(spark, scratch):
    # made-up records; only their positions matter here
    df = messages_df(spark, ["a", "b", "c"], partition=0).union(messages_df(spark, ["d", "e"], partition=1))
    df.write.parquet(f"{scratch}/topic")
    got = read_topic_since(spark, f"{scratch}/topic", {0: 2, 1: 0})
    assert rows(got, ["partition", "offset"]) == [(0, 2), (1, 0), (1, 1)]
    assert rows(df.where(starting_offsets_filter(1)), ["partition", "offset"]) == [(0, 1), (0, 2), (1, 1)]
    assert kafka_starting_offsets("temperatures", {1: 5, 0: 7}) == '{"temperatures":{"0":7,"1":5}}'


def test_kafka_needs_servers(spark):
    from thermowire.sources.topic import read_topic

    with pytest.raises(ValueError, match="bootstrap"):
        read_topic(spark, "temperatures", format="kafka")


def test_table_zone_is_fixed(spark, scratch):
    utc = IngestTarget(f"{scratch}/t")
    utc.check_zone(spark)
    write_ingest(messages_df(spark, [envelope("d", "1", "2", 5, 1748736000)]), utc)
    IngestTarget(f"{scratch}/t").check_zone(spark)
    with pytest.raises(ValueError, match="zone"):
        IngestTarget(f"{scratch}/t", "Europe/Riga").check_zone(spark)


def test_record_writer_in_a_stream(spark, scratch):
    data = [(f"K{i}", "d", i, "1", "2", f"t{i}", "{}") for i in range(5)]
    spark.createDataFrame(data, COLS).repartition(2).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(COLS).parquet(f"{scratch}/in")
    writer = RecordWriter(JsonLinesStore.connector(f"{scratch}/store"), reading_to_put)
    q = stream.writeStream.foreach(writer).option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start()
    q.awaitTermination()
    lines = [json.loads(line) for f in os.listdir(f"{scratch}/store") for line in open(f"{scratch}/store/{f}")]
    assert sorted(r["row"] for r in lines) == [f"K{i}" for i in range(5)]
    assert all(set(r["cells"]) == {"t:de", "t:te", "t:lo", "t:la", "t:ts", "r:json"} for r in lines)


def test_job_runner_writes_a_result(spark, tables_root, scratch):
    from thermowire.__main__ import find_job, main

    assert find_job("readings_per_day").__name__ == "readings_per_day"
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    main(["readings_per_day", f"{tables_root}/sf0.001", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").columns == ["day", "n_readings", "n_devices"]
