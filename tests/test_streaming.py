"""Streams equal batch for any split, survive restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from tests.helpers import envelope, messages_df, rows
from thermowire.operators import rollups
from thermowire.operators.decode import parse_messages
from thermowire.operators.delivery import delivery_totals
from thermowire.operators.ingest import ingest_messages, rejected_messages
from thermowire.schema import BACKFILL_SCHEMA, SEND_OUTCOMES_SCHEMA, TOPIC_SCHEMA
from thermowire.sources.ingest_target import IngestTarget, read_quarantine
from thermowire.sources.sinks import readings_to_messages
from thermowire.sources.table import read_mapped_table
from thermowire.streaming.delivery import delivery_totals_stream, latest_totals
from thermowire.streaming.ingest import ingest_stream, read_ingest_metrics, run_to_end
from thermowire.streaming.rollup import read_device_rollup, read_hourly_rollup, read_rollup, rebuild_rollup
from thermowire.streaming.publish import publish_stream

TABLE = ["id", "deviceId", "temperature", "longitude", "latitude", "time", "json", "day"]


def _land(df, folder: str, n_files: int) -> None:
    """Write records as ``n_files`` files of a landing folder (made-up split of one table)."""
    df.repartition(n_files, "partition").write.mode("append").parquet(folder)


def _stream(spark, folder, schema=TOPIC_SCHEMA):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_equals_batch_with_restart_and_replay(spark, sf001, scratch):
    messages = spark.read.schema(TOPIC_SCHEMA).parquet(f"{sf001}/messages.parquet")
    first = messages.where(F.col("partition") < 3)
    rest = messages.where(F.col("partition") >= 3)
    landing = f"{scratch}/landing"
    target = IngestTarget(f"{scratch}/table")
    _land(first, landing, 3)
    q = ingest_stream(_stream(spark, landing), target, f"{scratch}/cp", trigger=None,
                      metrics_path=f"{scratch}/metrics", rollup_path=f"{scratch}/rollup")
    run_to_end(q)
    _land(rest, landing, 5)
    q = ingest_stream(_stream(spark, landing), target, f"{scratch}/cp", trigger=None,
                      metrics_path=f"{scratch}/metrics", rollup_path=f"{scratch}/rollup")
    run_to_end(q)
    batch = ingest_messages(messages).select(*TABLE)
    want = rows(batch)
    assert rows(read_mapped_table(spark, target.table).select(*TABLE)) == want

    metrics = read_ingest_metrics(spark, f"{scratch}/metrics").collect()
    assert len(metrics) >= 4
    assert sum(m.n_read for m in metrics) == messages.count()
    assert sum(m.n_rejected for m in metrics) == rejected_messages(messages).count()

    assert rows(read_quarantine(spark, target).select("partition", "offset", "json", "reason")) == rows(
        rejected_messages(messages).select("partition", "offset", "json", "reason"))
    figures = read_device_rollup(spark, f"{scratch}/rollup")
    assert rows(figures.select("deviceId", "max_temperature")) == rows(rollups.max_per_device(batch))
    assert rows(figures.select("deviceId", "n_readings")) == rows(rollups.count_per_device(batch))
    hourly = rollups.hourly_max_per_device(ingest_messages(messages))
    assert rows(read_hourly_rollup(spark, f"{scratch}/rollup")) == rows(hourly)
    assert read_rollup(spark, f"{scratch}/rollup").count() == hourly.count()
    rebuild_rollup(spark, target.table, f"{scratch}/rebuilt")
    assert rows(read_rollup(spark, f"{scratch}/rebuilt")) == rows(read_rollup(spark, f"{scratch}/rollup"))

    # replay every record on a fresh checkpoint into the same table
    q = ingest_stream(_stream(spark, landing), target, f"{scratch}/cp2", trigger=None)
    run_to_end(q)
    assert rows(read_mapped_table(spark, target.table).select(*TABLE)) == want
    assert rows(read_quarantine(spark, target).select("partition", "offset")) == rows(
        rejected_messages(messages).select("partition", "offset"))


def test_stream_max_drops_a_replaced_value(spark, scratch):
    landing = f"{scratch}/landing"
    later = dt.datetime(2025, 6, 3, tzinfo=dt.timezone.utc)
    messages_df(spark, [envelope("d", "1", "2", 90, 1748736000), envelope("d", "1", "2", 10, 1748736001)]).write.parquet(landing)
    target = IngestTarget(f"{scratch}/table")
    run_to_end(ingest_stream(_stream(spark, landing), target, f"{scratch}/cp", trigger=None, rollup_path=f"{scratch}/r"))
    assert rows(read_device_rollup(spark, f"{scratch}/r")) == [("d", 90, 2)]
    messages_df(spark, [envelope("d", "1", "2", 20, 1748736000)], start_offset=5, timestamp=later).write.mode(
        "append").parquet(landing)
    run_to_end(ingest_stream(_stream(spark, landing), target, f"{scratch}/cp", trigger=None, rollup_path=f"{scratch}/r"))
    assert rows(read_device_rollup(spark, f"{scratch}/r")) == [("d", 20, 2)]


def test_checkpoint_is_required(spark, scratch):
    import pytest

    with pytest.raises(ValueError, match="checkpoint"):
        ingest_stream(_stream(spark, scratch), IngestTarget(f"{scratch}/t"), checkpoint="")


def test_delivery_totals_stream_covers_rows_so_far(spark, scratch):
    t = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    log = [(i, "d", 1748736000 + i, t, ok, None) for i, ok in enumerate([True, True, False, None, True, False])]
    landing = f"{scratch}/log"
    spark.createDataFrame(log[:4], SEND_OUTCOMES_SCHEMA).coalesce(1).write.parquet(landing)
    stream = lambda: spark.readStream.schema(SEND_OUTCOMES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    run_to_end(delivery_totals_stream(stream(), f"{scratch}/out", f"{scratch}/cp", trigger=None))
    assert tuple(latest_totals(spark, f"{scratch}/out").first()) == (4, 2, 1)
    spark.createDataFrame(log[4:], SEND_OUTCOMES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run_to_end(delivery_totals_stream(stream(), f"{scratch}/out", f"{scratch}/cp", trigger=None))
    got = tuple(latest_totals(spark, f"{scratch}/out").first())
    assert got == (6, 3, 2) == tuple(delivery_totals(spark.createDataFrame(log, SEND_OUTCOMES_SCHEMA)).first())
    empty = spark.createDataFrame([], SEND_OUTCOMES_SCHEMA)
    assert tuple(delivery_totals(empty).first()) == (0, 0, 0)


def test_publish_stream_equals_batch(spark, sf001, scratch):
    backfill = spark.read.schema(BACKFILL_SCHEMA).parquet(f"{sf001}/backfill_readings.parquet")
    landing = f"{scratch}/in"
    backfill.repartition(4).write.parquet(landing)
    stream = spark.readStream.schema(BACKFILL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    run_to_end(publish_stream(stream, f"{scratch}/topic", f"{scratch}/cp", trigger=None))
    got = sorted(bytes(r.value) for r in spark.read.parquet(f"{scratch}/topic").collect())
    want = sorted(bytes(r.value) for r in readings_to_messages(backfill).collect())
    assert got == want
    # publishing again from the same checkpoint adds nothing
    stream = spark.readStream.schema(BACKFILL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    run_to_end(publish_stream(stream, f"{scratch}/topic", f"{scratch}/cp", trigger=None))
    assert spark.read.parquet(f"{scratch}/topic").count() == len(want)
    # parsing a published message returns the five values of its row
    msgs = spark.read.parquet(f"{scratch}/topic").select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    five = ["deviceId", "latitude", "longitude", "temperature", "time"]
    parsed = parse_messages(msgs).select(*five)
    assert rows(parsed) == rows(backfill.dropna(subset=five).select(*five))


def test_strict_stream_stops_on_a_bad_record(spark, scratch):
    import pytest

    from thermowire.sources.table import read_stored

    landing = f"{scratch}/landing"
    # made-up records: one good reading, then one with a quoted temperature
    bad = envelope("d", "1", "2", 5, 1748736001).replace('"temperature":5', '"temperature":"5"')
    messages_df(spark, [envelope("d", "1", "2", 5, 1748736000), bad]).coalesce(1).write.parquet(landing)
    target = IngestTarget(f"{scratch}/table")
    query = ingest_stream(_stream(spark, landing), target, f"{scratch}/cp", trigger=None, on_error="fail")
    with pytest.raises(Exception, match="field temperature is missing"):
        run_to_end(query)
    assert read_stored(spark, target.table).count() == 0


def test_any_split_gives_the_batch_result(spark, tmp_path_factory):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tests.test_ingest import GOLDEN

    payloads = [envelope(*g) for g in GOLDEN]
    want = rows(ingest_messages(messages_df(spark, payloads)).select(*TABLE))

    @settings(max_examples=3, deadline=None)
    @given(st.lists(st.integers(min_value=1, max_value=3), min_size=1, max_size=8))
    def check(sizes):
        folder = str(tmp_path_factory.mktemp("split"))
        start = 0
        for i, size in enumerate(sizes):
            chunk = payloads[start:start + size]
            if not chunk:
                break
            messages_df(spark, chunk, start_offset=start).coalesce(1).write.mode("append").parquet(f"{folder}/in")
            start += size
        if start < len(payloads):
            messages_df(spark, payloads[start:], start_offset=start).coalesce(1).write.mode("append").parquet(
                f"{folder}/in")
        target = IngestTarget(f"{folder}/table")
        run_to_end(ingest_stream(_stream(spark, f"{folder}/in"), target, f"{folder}/cp", trigger=None))
        assert rows(read_mapped_table(spark, target.table).select(*TABLE)) == want

    check()


def test_rollup_reads_touched_hours_only_and_survives_a_lost_refresh(spark, scratch, monkeypatch):
    import pytest

    from thermowire.streaming import ingest
    from thermowire.streaming.rollup import stored_hours

    hour = 1748736000
    # made-up readings of two devices in two hours; the second batch lowers one of them
    first = [envelope("a", "1", "2", 9, hour), envelope("b", "1", "2", 7, hour), envelope("a", "1", "2", 5, hour + 3600)]
    messages_df(spark, first).coalesce(1).write.parquet(f"{scratch}/in")
    target = IngestTarget(f"{scratch}/table")
    run = lambda: run_to_end(ingest_stream(
        _stream(spark, f"{scratch}/in"), target, f"{scratch}/cp", trigger=None, rollup_path=f"{scratch}/rollup"))
    run()
    messages_df(spark, [envelope("a", "1", "2", 3, hour)], start_offset=3).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    refresh = ingest.refresh_rollup

    def stopped(*_, **__):
        raise RuntimeError("stopped before the refresh")

    monkeypatch.setattr(ingest, "refresh_rollup", stopped)
    with pytest.raises(Exception, match="stopped before"):
        run()
    monkeypatch.setattr(ingest, "refresh_rollup", refresh)
    run()
    assert rows(read_device_rollup(spark, f"{scratch}/rollup")) == [("a", 5, 2), ("b", 7, 1)]
    day = dt.date(2025, 6, 1)
    plan = stored_hours(spark, target.table, [(day, hour // 3600)])._jdf.queryExecution().executedPlan().toString()
    assert f">= {hour})" in plan and f"<= {hour + 3599})" in plan and "PartitionFilters: [" in plan


def test_stream_jobs_read_a_table_in_one_file_or_many(spark, sf001, scratch):
    import pytest

    from thermowire.plans import inputs, stream_jobs

    for name in ("messages", "backfill_readings", "send_outcomes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(300).repartition(3).write.parquet(f"{scratch}/parts/{name}.parquet")
        spark.read.parquet(f"{scratch}/parts/{name}.parquet").coalesce(1).write.parquet(f"{scratch}/tmp-{name}")
        [file] = [f for f in os.listdir(f"{scratch}/tmp-{name}") if f.endswith(".parquet")]
        os.makedirs(f"{scratch}/one", exist_ok=True)
        shutil.copy(f"{scratch}/tmp-{name}/{file}", f"{scratch}/one/{name}.parquet")
    for job in ("ingest_topic_stream", "quarantine_stream", "readings_per_device_stream", "publish_stream", "delivery_totals_stream"):
        parts, one = (rows(getattr(stream_jobs, job)(spark, f"{scratch}/{d}")) for d in ("parts", "one"))
        assert parts == one and parts
    figures = stream_jobs.per_batch_ingest_metrics(spark, f"{scratch}/parts").agg(F.sum("n_read"), F.sum("n_accepted") + F.sum("n_rejected"))
    assert tuple(figures.first()) == (300, 300)
    with pytest.raises(FileNotFoundError):
        inputs.messages_stream(spark, f"{scratch}/nowhere")


def test_store_and_backfill_streams_keep_the_winner_whatever_the_batch(spark, scratch):
    from thermowire.plans.stream_jobs import shown_cells
    from thermowire.sources.ingest_target import write_ingest
    from thermowire.sources.sinks import JsonLinesStore
    from thermowire.streaming.backfill import backfill_stream
    from thermowire.streaming.store import store_stream

    second = 1748736000
    # made-up records of one reading: the later one arrives first
    newer = messages_df(spark, [envelope("d", "1", "2", 30, second), "{}"], start_offset=8)
    older = messages_df(spark, [envelope("d", "1", "2", 20, second)], start_offset=2)
    for records in (newer, older):
        records.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_to_end(store_stream(_stream(spark, f"{scratch}/in"), JsonLinesStore.connector(f"{scratch}/store"),
                                f"{scratch}/rejected", f"{scratch}/cp", trigger=None))
    shown = {(r["family"], r["qualifier"]): bytes(r["value"]) for r in shown_cells(spark, f"{scratch}/store").collect()}
    assert len(shown) == 6 and shown["t", "te"] == bytes([0, 0, 0, 30])
    assert rows(spark.read.parquet(f"{scratch}/rejected").select("offset", "reason")) == [(9, "data")]

    target = IngestTarget(f"{scratch}/table")
    target.check_zone(spark)
    write_ingest(newer, target)
    for number, degrees in ((7, 70), (3, 50)):
        spark.createDataFrame([(number, "d", "1", "2", degrees, second), (9, None, "1", "2", 1, second)], BACKFILL_SCHEMA).coalesce(
            1).write.mode("append").parquet(f"{scratch}/logs")
        run_to_end(backfill_stream(_stream(spark, f"{scratch}/logs", BACKFILL_SCHEMA), target, f"{scratch}/bad", f"{scratch}/cp2", trigger=None))
    run_to_end(backfill_stream(_stream(spark, f"{scratch}/logs", BACKFILL_SCHEMA), target, f"{scratch}/bad", f"{scratch}/cp3", trigger=None))
    assert rows(read_mapped_table(spark, target.table).select("temperature")) == [(70,)]
    own = read_mapped_table(spark, target.table, mapping=":key,t:te#b,t:fw", columns="k string, degrees int, firmware string")
    assert own.columns == ["k", "degrees", "firmware"] and rows(own.select("degrees", "firmware")) == [(70, None)]
