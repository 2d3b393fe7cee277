"""Jobs over whole test tables, compared with the plain-Python model."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tests import model
from tests.helpers import rows, sort_tuples
from thermowire.plans import backfill_jobs, delivery_jobs, ingest_jobs, reading_jobs

DAY = dt.date(2025, 6, 15)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, tables_root):
    tables = f"{tables_root}/{request.param}"
    records = model.load(tables, "messages")
    return {
        "dir": tables,
        "records": records,
        "checked": model.checked_messages(records),
        "R": model.readings(records),
    }


TABLE_COLS = ["id", "deviceId", "temperature", "longitude", "latitude", "time", "json", "day"]


def table_tuples(table: dict) -> list[tuple]:
    return sort_tuples(tuple(r[c] for c in TABLE_COLS) for r in table.values())


def test_ingest_topic_batch(spark, case):
    got = rows(ingest_jobs.ingest_topic_batch(spark, case["dir"]))
    assert got == table_tuples(case["R"])


def test_temperatures_view(spark, case):
    view = ingest_jobs.temperatures_view(spark, case["dir"])
    assert view.columns == TABLE_COLS
    assert rows(spark.table("temperatures")) == table_tuples(case["R"])


def test_parse_topic_messages(spark, case):
    got = rows(ingest_jobs.parse_topic_messages(spark, case["dir"]),
               ["partition", "offset", "json", "deviceId", "latitude", "longitude", "temperature", "time"])
    want = sort_tuples((c["partition"], c["offset"], c["json"], c["deviceId"], c["latitude"], c["longitude"],
                        c["temperature"], c["seconds"]) for c in case["checked"])
    assert got == want


def test_quarantine_and_counts(spark, case):
    rejected = [c for c in case["checked"] if c["reason"] is not None]
    got = rows(ingest_jobs.quarantine_bad_messages(spark, case["dir"]))
    assert got == sort_tuples((c["partition"], c["offset"], c["json"], c["reason"]) for c in rejected)
    counts = dict(rows(ingest_jobs.rejection_counts_per_reason(spark, case["dir"])))
    assert counts == dict(Counter(c["reason"] for c in rejected))
    assert sum(counts.values()) + sum(1 for c in case["checked"] if c["reason"] is None) == len(case["records"])


def test_ingest_in_zone(spark, case):
    want = model.readings(case["records"], zone="Europe/Riga")
    got = rows(ingest_jobs.ingest_in_zone(spark, case["dir"]))
    assert got == table_tuples(want)


def test_ingest_since_offsets(spark, case):
    later = [r for r in case["records"] if r["offset"] >= 1000]
    got = rows(ingest_jobs.ingest_since_offsets(spark, case["dir"]))
    assert got == table_tuples(model.readings(later))


def test_partition_offset_summary(spark, case):
    groups = defaultdict(list)
    for r in case["records"]:
        groups[(r["topic"], r["partition"])].append(r["offset"])
    want = sort_tuples((t, p, len(o), min(o), max(o), max(o) - min(o) + 1 - len(o)) for (t, p), o in groups.items())
    assert rows(ingest_jobs.partition_offset_summary(spark, case["dir"])) == want


def per_device(R):
    return model.by_device(R.values())


def test_device_aggregates(spark, case):
    R = case["R"]
    devs = per_device(R)
    d = case["dir"]
    assert rows(reading_jobs.max_temperature_per_device(spark, d)) == sort_tuples(
        (k, max(r["temperature"] for r in v)) for k, v in devs.items())
    assert rows(reading_jobs.readings_per_device(spark, d)) == sort_tuples((k, len(v)) for k, v in devs.items())
    on_day = model.by_device(r for r in R.values() if r["day"] == DAY)
    assert rows(reading_jobs.max_temperature_per_device_on_day(spark, d)) == sort_tuples(
        (k, max(r["temperature"] for r in v)) for k, v in on_day.items())
    assert rows(reading_jobs.readings_per_device_on_day(spark, d)) == sort_tuples((k, len(v)) for k, v in on_day.items())


def test_per_day_aggregates(spark, case):
    R = case["R"]
    d = case["dir"]
    pairs = defaultdict(list)
    days = defaultdict(list)
    for r in R.values():
        pairs[(r["deviceId"], r["day"])].append(r["temperature"])
        days[r["day"]].append(r["deviceId"])
    assert rows(reading_jobs.max_temperature_per_device_per_day(spark, d)) == sort_tuples(
        (k[0], k[1], max(v)) for k, v in pairs.items())
    assert rows(reading_jobs.readings_per_device_per_day(spark, d)) == sort_tuples(
        (k[0], k[1], len(v)) for k, v in pairs.items())
    assert rows(reading_jobs.readings_per_day(spark, d)) == sort_tuples(
        (k, len(v), len(set(v))) for k, v in days.items())


def test_hourly_rollup(spark, case):
    hours = defaultdict(list)
    for r in case["R"].values():
        start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=r["seconds"] - r["seconds"] % 3600)
        hours[(r["deviceId"], start)].append(r["temperature"])
    got = [(a, b.astimezone(dt.timezone.utc) if b.tzinfo else b.replace(tzinfo=dt.timezone.utc), c, n)
           for a, b, c, n in rows(reading_jobs.hourly_max_temperature_per_device(spark, case["dir"]))]
    want = [(k[0], k[1], max(v), len(v)) for k, v in hours.items()]
    # timestamps come back as naive local datetimes; compare as instants
    got_i = sort_tuples((a, int(b.timestamp()), c, n) for a, b, c, n in
                        ((a, _instant(b), c, n) for a, b, c, n in got))
    want_i = sort_tuples((a, int(b.timestamp()), c, n) for a, b, c, n in want)
    assert got_i == want_i


def _instant(value: dt.datetime) -> dt.datetime:
    return value if value.tzinfo else value.astimezone()


def test_extracts(spark, case):
    R = case["R"]
    d = case["dir"]
    lo = int(dt.datetime(2025, 6, 10, tzinfo=dt.timezone.utc).timestamp())
    hi = int(dt.datetime(2025, 6, 12, 12, tzinfo=dt.timezone.utc).timestamp())
    assert rows(reading_jobs.readings_in_time_range(spark, d)) == table_tuples(
        {k: r for k, r in R.items() if lo <= r["seconds"] < hi})
    assert rows(reading_jobs.readings_on_day(spark, d)) == table_tuples({k: r for k, r in R.items() if r["day"] == DAY})


def test_latest_first_last_top_silent(spark, case):
    devs = per_device(case["R"])
    d = case["dir"]
    latest = {k: max(v, key=lambda r: r["seconds"]) for k, v in devs.items()}
    assert rows(reading_jobs.latest_reading_per_device(spark, d)) == sort_tuples(
        (k, r["time"], r["temperature"], r["latitude"], r["longitude"], r["id"]) for k, r in latest.items())
    assert rows(reading_jobs.device_first_last_seen(spark, d)) == sort_tuples(
        (k, min(r["time"] for r in v), max(r["time"] for r in v), len({r["day"] for r in v})) for k, v in devs.items())
    ranked = sorted(devs.items(), key=lambda kv: (-len(kv[1]), kv[0].encode("utf-8")))[:10]
    got_top = sorted(tuple(r) for r in reading_jobs.top_devices_by_readings(spark, d).collect())
    assert got_top == [(i + 1, k, len(v)) for i, (k, v) in enumerate(ranked)]
    silent = {k: max((r["time"] for r in v if r["day"] < DAY), default=None)
              for k, v in devs.items() if all(r["day"] != DAY for r in v)}
    assert rows(reading_jobs.devices_silent_on_day(spark, d)) == sort_tuples(silent.items())


def test_locations_and_coverage(spark, case):
    devs = per_device(case["R"])
    d = case["dir"]
    locs = {k: len({(r["latitude"], r["longitude"]) for r in v}) for k, v in devs.items()}
    assert rows(reading_jobs.device_location_changes(spark, d)) == sort_tuples((k, n) for k, n in locs.items() if n > 1)
    want = []
    for k, v in devs.items():
        secs = sorted(r["seconds"] for r in v)
        gaps = [b - a - 1 for a, b in zip(secs, secs[1:])]
        want.append((k, min(r["time"] for r in v), max(r["time"] for r in v), len(v),
                     secs[-1] - secs[0] + 1 - len(v), max(gaps, default=0)))
    assert rows(reading_jobs.coverage_per_device(spark, d)) == sort_tuples(want)


def test_message_level_audits(spark, case):
    acc = [c for c in case["checked"] if c["reason"] is None]
    d = case["dir"]
    devs = model.by_device(acc)
    want = []
    for k, v in devs.items():
        ids = defaultdict(set)
        for r in v:
            ids[r["id"]].add(r["temperature"])
        want.append((k, len(v), len(ids), len(v) - len(ids), sum(1 for t in ids.values() if len(t) > 1)))
    assert rows(reading_jobs.superseded_readings_per_device(spark, d)) == sort_tuples(want)
    lags = []
    for k, v in devs.items():
        ls = [(model.micros(r["timestamp"]) - r["seconds"] * 1_000_000) / 1e6 for r in v]
        lags.append((k, len(ls), sum(1 for x in ls if x > 60), max(ls)))
    got = rows(reading_jobs.arrival_lag_per_device(spark, d))
    assert [g[:3] for g in got] == [w[:3] for w in sort_tuples(lags)]
    assert all(math.isclose(g[3], w[3], abs_tol=1e-6) for g, w in zip(got, sort_tuples(lags)))


def test_backfill_jobs(spark, case):
    d = case["dir"]
    raw = model.load(d, "backfill_readings")
    checked = model.backfill_checked(raw)
    got_rej = rows(backfill_jobs.backfill_rejected_rows(spark, d))
    assert got_rej == sort_tuples((r["reading_no"], r["reason"]) for r in checked if r["reason"] is not None)
    B = model.backfill_readings(raw)
    assert rows(backfill_jobs.ingest_backfill_readings(spark, d)) == table_tuples(B)
    R = case["R"]
    conflicts = [(k, R[k]["deviceId"], R[k]["time"], R[k]["temperature"], b["temperature"])
                 for k, b in B.items() if k in R and R[k]["temperature"] != b["temperature"]]
    assert rows(backfill_jobs.backfill_vs_topic_conflicts(spark, d)) == sort_tuples(conflicts)
    merged = dict(R)
    merged.update(B)
    assert rows(backfill_jobs.upsert_backfill_into_table(spark, d)) == table_tuples(merged)
    assert rows(backfill_jobs.max_temperature_per_device_after_backfill(spark, d)) == sort_tuples(
        (k, max(r["temperature"] for r in v)) for k, v in model.by_device(merged.values()).items())


def test_publish_and_replay(spark, case):
    d = case["dir"]
    raw = model.load(d, "backfill_readings")
    complete = [r for r in raw if all(r[c] is not None for c in ("deviceId", "latitude", "longitude", "temperature", "time"))]
    want = sorted(model.envelope(r["deviceId"], r["latitude"], r["longitude"], r["temperature"], r["time"]).encode("utf-8")
                  for r in complete)
    got = backfill_jobs.publish_readings_to_topic(spark, d).collect()
    assert sorted(bytes(r.value) for r in got) == want
    assert {(r.key, r.topic) for r in got} == {(None, "temperatures")}
    replay = backfill_jobs.replay_table_to_topic(spark, d).collect()
    assert sorted(bytes(r.value) for r in replay) == sorted(r["json"].encode("utf-8") for r in case["R"].values())


def test_delivery_jobs(spark, case):
    d = case["dir"]
    log = model.load(d, "send_outcomes")
    tot = lambda v: (len(v), sum(1 for r in v if r["ok"] is True), sum(1 for r in v if r["ok"] is False))
    assert rows(delivery_jobs.delivery_totals(spark, d)) == [tot(log)]
    groups = defaultdict(list)
    for r in log:
        groups[r["device_id"]].append(r)
    assert rows(delivery_jobs.delivery_totals_per_device(spark, d)) == sort_tuples((k,) + tot(v) for k, v in groups.items())
    failed = Counter(None if r["error"] is None else r["error"].split(":", 1)[0].strip() for r in log if r["ok"] is False)
    assert rows(delivery_jobs.delivery_failures_by_error_type(spark, d)) == sort_tuples(failed.items())
    D = {(r["device_id"], r["reading_time"]) for r in log if r["ok"] is True}
    S = {(r["deviceId"], r["seconds"]) for r in case["R"].values()}
    devices = {k for k, _ in D | S}
    want = [(k, sum(1 for p in D if p[0] == k), sum(1 for p in S if p[0] == k),
             sum(1 for p in D - S if p[0] == k), sum(1 for p in S - D if p[0] == k)) for k in devices]
    assert rows(delivery_jobs.delivery_vs_topic_reconciliation(spark, d)) == sort_tuples(want)


def test_added_reports(spark, case):
    d = case["dir"]
    pairs = defaultdict(list)
    for r in case["R"].values():
        pairs[(r["deviceId"], r["day"])].append(r["temperature"])
    got = rows(reading_jobs.daily_temperature_summary_per_device(spark, d))
    want = sort_tuples((k[0], k[1], len(v), min(v), sum(v) / len(v), max(v)) for k, v in pairs.items())
    assert [g[:4] + g[5:] for g in got] == [w[:4] + w[5:] for w in want]
    assert all(math.isclose(g[4], w[4]) for g, w in zip(got, want))

    days = defaultdict(list)
    for r in case["checked"]:
        if r["reason"] is None:
            days[r["day"]].append((model.micros(r["timestamp"]) - r["seconds"] * 1_000_000) / 1e6 > 60)
    got = rows(reading_jobs.late_arrivals_per_day(spark, d))
    assert [g[:3] for g in got] == sort_tuples((k, len(v), sum(v)) for k, v in days.items())

    def off(text_lat, text_lon):
        try:
            la, lo = float(text_lat), float(text_lon)
        except ValueError:
            return True
        return abs(la) > 90 or abs(lo) > 180

    locs = Counter((r["deviceId"], r["latitude"], r["longitude"]) for r in case["R"].values()
                   if off(r["latitude"], r["longitude"]))
    assert rows(reading_jobs.off_globe_locations(spark, d)) == sort_tuples(k + (n,) for k, n in locs.items())
