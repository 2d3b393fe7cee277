"""Compaction of a table in use, and the order of writes across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import T0, envelope, messages_df, rows
from thermowire.plans.stream_jobs import ingest_and_compact
from thermowire.schema import BACKFILL_SCHEMA, TOPIC_SCHEMA
from thermowire.sources import live_table
from thermowire.sources.ingest_target import IngestTarget, write_ingest
from thermowire.sources.live_table import LiveTable
from thermowire.sources.table import read_mapped_table
from thermowire.streaming.backfill import backfill_stream
from thermowire.streaming.ingest import ingest_stream, read_ingest_metrics, run_to_end
from thermowire.streaming.rollup import read_device_rollup

SECOND = 1748736000


def deliver(spark, landing: str, payloads: list[str], offset: int, later: int = 0) -> None:
    records = messages_df(spark, payloads, start_offset=offset, timestamp=T0 + dt.timedelta(seconds=later))
    records.coalesce(1).write.mode("append").parquet(landing)


def topic(spark, landing: str):
    return spark.readStream.schema(TOPIC_SCHEMA).parquet(landing)


def held(table: LiveTable, spark, physical: bool = False):
    return rows((table.stored(spark) if physical else table.read(spark)).select("deviceId", "temperature"))


def test_compaction_keeps_one_row_per_id_and_the_write_order(spark, scratch):
    table, landing = LiveTable(f"{scratch}/table"), f"{scratch}/in"
    deliver(spark, landing, [envelope("a", "1", "2", 5, SECOND), envelope("a", "1", "2", 9, SECOND), "{}"], 10)
    assert held(table, spark) == []
    ingest_and_compact(topic(spark, landing), table, f"{scratch}/cp")
    assert held(table, spark, physical=True) == [("a", 9)]
    deliver(spark, landing, [envelope("a", "1", "2", 3, SECOND), envelope("b", "1", "2", 4, SECOND), "{}"], 1)  # late and older
    run_to_end(ingest_stream(topic(spark, landing), table, f"{scratch}/cp", trigger=None, metrics_path=f"{scratch}/metrics"))
    assert held(table, spark) == [("a", 9), ("b", 4)]
    assert len(held(table, spark, physical=True)) == 3
    table.compact(spark)
    assert held(table, spark, physical=True) == [("a", 9), ("b", 4)]
    assert rows(table.quarantine(spark).select("offset", "reason")) == [(3, "data"), (12, "data")]
    assert table.remove_replaced(spark) == []
    assert len([name for name in os.listdir(f"{scratch}/table") if name.startswith("part=")]) == 1
    assert rows(read_ingest_metrics(spark, f"{scratch}/metrics").select("n_read", "n_accepted", "n_rejected", "n_written")) == [(3, 2, 1, 2)]
    table.compact(spark)  # nothing new: no new version
    assert os.listdir(f"{scratch}/table/_versions").count("2") == 0


def test_a_compaction_moves_each_row_once(spark, scratch, monkeypatch):
    table, newest = LiveTable(f"{scratch}/table"), {}
    for delivery, warmer in enumerate([(7, 1), (3, 9)]):
        readings = [(f"d{n % 5}", SECOND + n % 60 * 7200, n % 11 + more) for more in warmer for n in range(delivery * 40, 200)]
        newest |= {(device, second): temperature for device, second, temperature in readings}
        deliver(spark, f"{scratch}/in", ["{}", *[envelope(device, "1", "2", degree, second) for device, second, degree in readings]], delivery * 1000)
        run_to_end(ingest_stream(topic(spark, f"{scratch}/in"), table, f"{scratch}/cp", trigger=None))
    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda writer, *args: (written.append(writer._df), write(writer, *args)))
    table.compact(spark)
    [plan] = [df._jdf.queryExecution().executedPlan().toString() for df in written if "deviceId" in df.columns]
    assert plan.count("Exchange") == 1
    expected = sorted((device, second, temperature) for (device, second), temperature in newest.items())
    assert rows(table.stored(spark).select("deviceId", "epoch_seconds", "temperature")) == expected
    assert rows(table.quarantine(spark).select("offset")) == [(0,), (1000,)]


@pytest.mark.parametrize("step", ["before the rows", "before the switch", "before the removal"])
def test_a_stopped_compaction_changes_no_read(spark, scratch, monkeypatch, step):
    table, landing = LiveTable(f"{scratch}/table"), f"{scratch}/in"
    deliver(spark, landing, [envelope("a", "1", "2", 5, SECOND), envelope("a", "1", "2", 9, SECOND)], 0)
    run_to_end(ingest_stream(topic(spark, landing), table, f"{scratch}/cp", trigger=None))

    def stopped(*_):
        raise RuntimeError("stopped")

    write = live_table.write_checked
    if step == "before the rows":
        monkeypatch.setattr(live_table, "write_checked", stopped)
    elif step == "before the switch":
        monkeypatch.setattr(live_table, "write_checked", lambda *args: (write(*args), stopped()))
    if step == "before the removal":
        table.compact(spark)
    else:
        with pytest.raises(RuntimeError, match="stopped"):
            table.compact(spark)
    monkeypatch.undo()
    other = LiveTable(f"{scratch}/table")  # another process goes on
    assert held(other, spark) == [("a", 9)]
    deliver(spark, landing, [envelope("b", "1", "2", 1, SECOND)], 7)
    run_to_end(ingest_stream(topic(spark, landing), other, f"{scratch}/cp", trigger=None))
    other.compact(spark)
    assert held(other, spark, physical=True) == [("a", 9), ("b", 1)]
    assert other.remove_replaced(spark)  # files of the first process are left to it


def test_a_restarted_backfill_keeps_its_place_among_newer_messages(spark, scratch):
    target = IngestTarget(f"{scratch}/table")
    target.check_zone(spark)
    write_ingest(messages_df(spark, [envelope("d", "1", "2", 30, SECOND)]), target)

    def merge(reading_no: int, degrees: int, checkpoint: str) -> None:
        row = (reading_no, "d", "1", "2", degrees, SECOND)
        spark.createDataFrame([row], BACKFILL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/logs")
        logs = spark.readStream.schema(BACKFILL_SCHEMA).parquet(f"{scratch}/logs")
        run_to_end(backfill_stream(logs, target, f"{scratch}/bad", f"{scratch}/{checkpoint}", trigger=None))

    merge(9, 99, "cp")
    write_ingest(messages_df(spark, [envelope("e", "1", "2", 1, SECOND)], start_offset=5, timestamp=T0 + dt.timedelta(hours=1)), target)
    for checkpoint in ("cp", "cp", "new"):
        merge(5, 55, checkpoint)
        assert rows(read_mapped_table(spark, target.table).select("deviceId", "temperature")) == [("d", 99), ("e", 1)]


def test_a_rollup_stays_right_on_a_new_checkpoint(spark, scratch):
    target, landing = IngestTarget(f"{scratch}/table"), f"{scratch}/in"
    for k, (degrees, checkpoint) in enumerate([(1, "a"), (2, "a"), (70, "b")]):
        deliver(spark, landing, [envelope("d", "1", "2", degrees, SECOND + k)], k)
        run_to_end(ingest_stream(topic(spark, landing), target, f"{scratch}/{checkpoint}", trigger=None, rollup_path=f"{scratch}/rollup"))
    assert rows(read_device_rollup(spark, f"{scratch}/rollup")) == [("d", 70, 3)]
