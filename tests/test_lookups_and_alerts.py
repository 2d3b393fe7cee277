"""Single readings by key, bulk-load files, devices over spans of days, and alerts for silent devices."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import T0, envelope, messages_df, rows
from thermowire.operators.cells import to_cells
from thermowire.operators.ingest import accepted_readings
from thermowire.plans import store_jobs
from thermowire.schema import TOPIC_SCHEMA
from thermowire.sources.sinks import write_sorted_ranges
from thermowire.sources.table import append_readings, compact_table, look_up, read_mapped_table
from thermowire.streaming.ingest import run_to_end
from thermowire.streaming.silence import silence_stream

SECOND = 1748736000


def test_look_up_gives_the_stored_row_of_each_known_key(spark, scratch):
    made_up = [envelope("a", "1", "2", 5, SECOND), envelope("A", "1", "2", 6, SECOND), envelope("a", "1", "2", 7, SECOND)]
    append_readings(accepted_readings(messages_df(spark, made_up)), f"{scratch}/table")
    keys = [("a", SECOND), ("a", SECOND), ("a ", SECOND), ("A", SECOND + 1), ("b", 10**15)]
    assert rows(look_up(spark, f"{scratch}/table", keys).select("deviceId", "temperature")) == [("a", 7)]
    assert look_up(spark, f"{scratch}/table", []).count() == 0


def test_one_id_skips_row_groups_that_lack_it(spark, sf001, scratch):
    append_readings(accepted_readings(spark.read.schema(TOPIC_SCHEMA).parquet(f"{sf001}/messages.parquet")), f"{scratch}/table")
    compact_table(spark, f"{scratch}/table", f"{scratch}/compacted", rows_per_file=200)
    table = read_mapped_table(spark, f"{scratch}/compacted", resolve=False)
    one = table.where("id > '8'").orderBy("id").first()  # in the middle of the digests of every file
    files = [f.removeprefix("file://").removeprefix("file:") for f in table.where(table["day"] == one["day"]).inputFiles()]
    day = [pq.ParquetFile(f).metadata for f in files if f"day={one['day']}" in f]
    ranges = [m.row_group(0).column(0).statistics for m in day]
    assert len(day) > 1 and all(r.min <= one["id"] <= r.max for r in ranges)

    def rows_scanned(condition: str) -> int:
        found = table.where(f"day = '{one['day']}'").where(condition)
        assert [r["id"] for r in found.collect()] == [one["id"]]
        scans, left = 0, [found._jdf.queryExecution().executedPlan()]
        while left:
            node = left.pop()
            if node.nodeName().startswith("Scan"):
                scans += node.metrics().apply("numOutputRows").value()
            left += [node.children().apply(i) for i in range(node.children().size())]
        return scans

    assert rows_scanned(f"id = '{one['id']}'") < sum(m.num_rows for m in day) / 2


def test_bulk_load_files_are_one_sorted_run(spark, sf001):
    cells = store_jobs.bulk_load_store_files(spark, sf001, ranges=16)
    files: dict[int, list[tuple]] = {}
    for name in cells.inputFiles():
        number = int(name.partition("range_no=")[2].partition("/")[0])
        assert number not in files
        table = pq.read_table(name.removeprefix("file://").removeprefix("file:"), partitioning=None)
        files[number] = [tuple(r.values()) for r in table.select(["id", "family", "qualifier", "value"]).to_pylist()]
    every = [cell for number in sorted(files) for cell in files[number]]
    keys = [cell[:3] for cell in every]
    assert keys == sorted(set(keys))
    assert max(map(len, files.values())) < 2 * len(every) / 16
    assert sorted(every) == sorted((*r[:3], bytes(r[3])) for r in store_jobs.export_table_to_cells(spark, sf001).collect())


def test_every_range_is_written_by_a_task_of_its_own(spark, scratch):
    rows_of_ids = spark.range(400).select(F.upper(F.md5(F.col("id").cast("string"))).alias("id"), F.lit("5").alias("temperature"))
    write_sorted_ranges(rows_of_ids, f"{scratch}/rows", 16, to_cells)
    write_sorted_ranges(to_cells(rows_of_ids), f"{scratch}/cells", 16)
    for place in ("rows", "cells"):
        written = spark.read.parquet(f"{scratch}/{place}")
        tasks = {name.partition("range_no=")[2].split("/part-")[0]: name.partition("/part-")[2][:5] for name in written.inputFiles()}
        assert len(tasks) == len(set(tasks.values())) == 16
        assert rows(written.select("id", "family", "qualifier", "value")) == rows(to_cells(rows_of_ids))


def test_each_silence_is_reported_once_whatever_the_batches(spark, scratch):
    hour = dt.timedelta(hours=1)

    def arrive(*signs: tuple[float, str | None]) -> None:
        """Made-up records at so many hours: of a device, or rejected ones."""
        for hours, device in signs:
            payload = "{}" if device is None else envelope(device, "1", "2", 5, SECOND)
            messages_df(spark, [payload], timestamp=T0 + hours * hour).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{scratch}/in")
        run_to_end(silence_stream(stream, 6 * hour, f"{scratch}/alerts", f"{scratch}/cp", trigger=None))

    def alerts() -> list[tuple[str, float]]:
        found = spark.read.schema("deviceId string, silent_since timestamp").parquet(f"{scratch}/alerts")
        return [(r[0], (r[1].astimezone(dt.timezone.utc) - T0) / hour) for r in found.orderBy("silent_since", "deviceId").collect()]

    arrive((0, "a"), (1, "b"), (6, "a"))
    assert alerts() == []
    arrive((7, None))  # b was heard exactly six hours ago
    assert alerts() == []
    arrive((7.5, None))
    assert alerts() == [("b", 1)]
    arrive((9, "b"), (9, "a"), (16, "b"))  # b returns, and both fall silent
    assert alerts() == [("b", 1), ("a", 9), ("b", 9)]
    arrive((30, None), (30, "a"))
    assert alerts() == [("b", 1), ("a", 9), ("b", 9), ("b", 16)]
