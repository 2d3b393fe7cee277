"""Topic ingest: golden readings, bad payloads, zones, strict mode and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermowire.operators import rollups
from thermowire.operators.ingest import accepted_readings, checked_messages, ingest_messages, rejected_messages
from thermowire.operators.validate import require_complete
from thermowire.operators.decode import parse_messages
from tests.helpers import envelope, messages_df, rows

# Made-up readings covering overwrite, replay, midnight, late arrival and
# negative maxima, in arrival order.
GOLDEN = [
    ("dev-a", "56.95", "24.1", 21, 1542672000),
    ("dev-a", "56.95", "24.1", 99, 1542715200),
    ("dev-a", "56.95", "24.1", 30, 1542715200),
    ("dev-a", "56.95", "24.1", 100, 1542758400),
    ("dev-b", "90.5", "180.25", -5, 1542758399),
    ("dev-b", "90.5", "180.25", -5, 1542758399),
    ("dev-b", "90.5", "180.25", -100, 1542672001),
    ("dev-c", "1.0E-4", "-0.5", 0, 1542671999),
]


@pytest.fixture
def golden(spark):
    return messages_df(spark, [envelope(*g) for g in GOLDEN])


def test_golden_keys_and_overwrite(golden):
    table = ingest_messages(golden)
    got = rows(table, ["id", "deviceId", "temperature", "time"])
    assert got == sorted([
        ("1DFFECA744F89D6098D75F1729C2304A", "dev-a", 30, "2018-11-20T12:00:00Z"),
        ("3E8A39B10048DB4CBC13D6E766AB1078", "dev-c", 0, "2018-11-19T23:59:59Z"),
        ("4A842025492E0A56A331F085568DAAA8", "dev-a", 100, "2018-11-21T00:00:00Z"),
        ("5358D8573276FB1C3B4CBB89C9A25EB9", "dev-b", -100, "2018-11-20T00:00:01Z"),
        ("9CCCDAB08C812EBCC3EAD1B08934B7C6", "dev-b", -5, "2018-11-20T23:59:59Z"),
        ("FE53CCC05D99C228678FC4A447FC3263", "dev-a", 21, "2018-11-20T00:00:00Z"),
    ])
    coords = {r.deviceId: (r.latitude, r.longitude) for r in table.collect()}
    assert coords["dev-c"] == ("1.0E-4", "-0.5") and coords["dev-b"] == ("90.5", "180.25")


def test_golden_queries(golden):
    table = ingest_messages(golden)
    assert dict(rows(rollups.max_per_device(table))) == {"dev-a": 100, "dev-b": -5, "dev-c": 0}
    assert dict(rows(rollups.count_per_device(table))) == {"dev-a": 3, "dev-b": 2, "dev-c": 1}
    assert dict(rows(rollups.max_per_device_on_day(table, "2018-11-20"))) == {"dev-a": 30, "dev-b": -5}


def test_golden_in_other_zone(golden):
    table = ingest_messages(golden, zone="Europe/Riga")
    assert dict(rows(rollups.max_per_device_on_day(table, "2018-11-20"))) == {"dev-a": 30, "dev-b": -100, "dev-c": 0}
    times = {r.time for r in table.collect()}
    assert "2018-11-20T02:00:00+02:00" in times


def test_winner_does_not_depend_on_record_order(spark):
    late = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    early = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    a = messages_df(spark, [envelope("d", "1", "2", 5, 1748736000)], partition=1, start_offset=7, timestamp=late)
    b = messages_df(spark, [envelope("d", "1", "2", 9, 1748736000)], partition=3, start_offset=9, timestamp=early)
    assert rows(ingest_messages(a.union(b)), ["temperature"]) == [(5,)]
    assert rows(ingest_messages(b.union(a)), ["temperature"]) == [(5,)]
    # same timestamp: the higher partition wins, then the higher offset
    c = messages_df(spark, [envelope("d", "1", "2", 7, 1748736000)], partition=2, start_offset=0, timestamp=late)
    assert rows(ingest_messages(a.union(c)), ["temperature"]) == [(7,)]


BASE = envelope("dev-a", "56.95", "24.1", 21, 1542672000)
# Made-up payloads: the base message with one deliberate fault each, then
# odd but valid variants of it.
BAD = {
    "temperature missing": ('{"data":{"deviceId":"dev-a","location":{"latitude":"56.95","longitude":"24.1"},"time":1542672000}}', "temperature"),
    "temperature quoted": (BASE.replace('"temperature":21', '"temperature":"21"'), "temperature"),
    "temperature fractional": (BASE.replace('"temperature":21', '"temperature":21.5'), "temperature"),
    "temperature too big": (BASE.replace('"temperature":21', '"temperature":2147483648'), "temperature"),
    "deviceid lower case": (BASE.replace('"deviceId"', '"deviceid"'), "deviceId"),
    "latitude missing": (BASE.replace('"latitude":"56.95",', ''), "latitude"),
    "longitude null": (BASE.replace('"longitude":"24.1"', '"longitude":null'), "longitude"),
    "cut off": (BASE[:40], "data"),
    "array wrapped": ("[" + BASE + "]", "data"),
    "empty object": ("{}", "data"),
    "data null": ('{"data":null}', "data"),
    "empty value": ("", "data"),
    "null value": (None, "data"),
    "not utf-8": (b"\xff\xfe" + BASE[2:].encode(), "data"),
    "milliseconds": (BASE.replace("1542672000", "1542672000000"), "time"),
}
GOOD = {
    "extra field": BASE.replace('"time":1542672000', '"time":1542672000,"note":"x"'),
    "bare latitude": BASE.replace('"latitude":"56.95"', '"latitude":56.950'),
    "back to back": BASE + BASE.replace("21", "99"),
    "other key order": '{"data":{"time":1542672000,"temperature":21,"location":{"longitude":"24.1","latitude":"56.95"},"deviceId":"dev-a"}}',
    "pretty": '{\n  "data" : {\n    "deviceId" : "dev-a",\n    "location" : {"latitude" : "56.95", "longitude" : "24.1"},\n    "temperature" : 21,\n    "time" : 1542672000\n  }\n}',
}


def test_bad_payloads_get_their_reason(spark):
    names = list(BAD)
    df = messages_df(spark, [BAD[n][0] for n in names])
    got = {r.offset: r.reason for r in rejected_messages(df).collect()}
    assert {names[o]: reason for o, reason in got.items()} == {n: BAD[n][1] for n in names}
    replaced = {r.offset: r.json for r in rejected_messages(df).collect()}
    assert replaced[names.index("not utf-8")].startswith("��")
    assert replaced[names.index("null value")] is None


def test_odd_but_valid_payloads_are_accepted(spark):
    names = list(GOOD)
    df = messages_df(spark, [GOOD[n] for n in names])
    assert rejected_messages(df).count() == 0
    got = accepted_readings(df).select("offset", "latitude", "temperature", "json").collect()
    assert {(r.latitude, r.temperature) for r in got} == {("56.95", 21)}
    assert {r.json for r in got} == set(GOOD.values())


def test_strict_mode_names_the_field(spark):
    df = messages_df(spark, [BASE, BAD["temperature quoted"][0]])
    strict = require_complete(parse_messages(df), on_error="fail", has_data="has_data")
    with pytest.raises(Exception, match="field temperature is missing"):
        strict.collect()
    ok = require_complete(parse_messages(messages_df(spark, [BASE])), on_error="fail", has_data="has_data")
    assert ok.count() == 1
    flagged = require_complete(parse_messages(df), on_error="flag", has_data="has_data")
    assert sorted(r.reason or "" for r in flagged.collect()) == ["", "temperature"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_parses_once_and_prunes_by_day(spark, sf001):
    from thermowire.plans import inputs

    table = ingest_messages(inputs.messages(spark, sf001))
    query = rollups.max_per_device_on_day(table, "2025-06-15")
    plan = query._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    physical = _plan(query)
    assert "PythonUDF" not in physical and "BatchEvalPython" not in physical
    # the day filter sits below the shuffle that resolves ids
    filter_pos = physical.find("2025-06-15")
    exchange_pos = physical.find("Exchange hashpartitioning(day")
    assert filter_pos > exchange_pos > 0


def test_checked_messages_has_one_row_per_record(spark, odd):
    from thermowire.plans import inputs

    m = inputs.messages(spark, odd)
    assert checked_messages(m).count() == m.count()
    assert parse_messages(m).where(F.col("json").isNull()).count() == m.where(F.col("value").isNull()).count()


def test_plan_reduces_hot_keys_before_shuffles(spark, sf001):
    from thermowire.plans import inputs

    table = ingest_messages(inputs.messages(spark, sf001))
    plan = _plan(rollups.max_per_device(table))
    resolve_exchange = plan.find("Exchange hashpartitioning(day")
    device_exchange = plan.find("Exchange hashpartitioning(deviceId")
    # the plan prints top-down: each exchange has its map-side reduction below it
    assert "WindowGroupLimit" in plan[resolve_exchange:] and "Partial" in plan[resolve_exchange:]
    assert "partial_max(temperature" in plan[device_exchange:resolve_exchange]
    for rollup in (rollups.first_last_seen, rollups.coverage_per_device, rollups.count_per_device):
        assert "SortAggregate" not in _plan(rollup(table))


def test_hot_id_replays_resolve_to_one_row(spark):
    # Made-up topic: one reading replayed 3,000 times across 8 input partitions,
    # plus 6,000 other readings.
    hot = envelope("hot", "1", "2", 5, 1748736000)
    payloads = [hot] * 3000 + [envelope(f"d{i}", "1", "2", i % 50, 1748736000 + i) for i in range(6000)]
    df = messages_df(spark, payloads).repartition(8)
    resolved = ingest_messages(df)
    assert resolved.count() == 6001
    assert rows(resolved.where(F.col("deviceId") == "hot"), ["temperature"]) == [(5,)]
