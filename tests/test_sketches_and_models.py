"""Approximate aggregates against exact values; anomaly scores and clusters by their purpose."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import model
from tests.helpers import rows
from thermowire.plans import reading_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, tables_root):
    tables = f"{tables_root}/{request.param}"
    records = model.load(tables, "messages")
    return {"dir": tables, "checked": model.checked_messages(records), "R": model.readings(records)}


def _rank_ok(values: list, got, q: float, slack: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    exact_rank = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(r - exact_rank) <= slack * n for r in ranks)


def test_distinct_devices_per_day(spark, case):
    exact = defaultdict(set)
    for r in case["R"].values():
        exact[r["day"]].add(r["deviceId"])
    got = dict(rows(reading_jobs.approx_distinct_devices_per_day(spark, case["dir"])))
    assert set(got) == set(exact)
    for day, devices in exact.items():
        n = len(devices)
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_readings_per_device_estimate(spark, case):
    exact = defaultdict(set)
    for r in case["checked"]:
        if r["reason"] is None:
            exact[r["deviceId"]].add(r["id"])
    got = dict(rows(reading_jobs.approx_readings_per_device(spark, case["dir"])))
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_temperature_quantiles(spark, case):
    temps = defaultdict(list)
    for r in case["R"].values():
        temps[r["deviceId"]].append(r["temperature"])
    got = {k: (a, b) for k, a, b in rows(reading_jobs.approx_temperature_quantiles_per_device(spark, case["dir"]))}
    assert set(got) == set(temps)
    for k, v in temps.items():
        assert _rank_ok(v, got[k][0], 0.5, 0.01) and _rank_ok(v, got[k][1], 0.95, 0.01)


def test_arrival_lag_quantiles(spark, case):
    lags = defaultdict(list)
    for r in case["checked"]:
        if r["reason"] is None:
            lags[r["day"]].append((model.micros(r["timestamp"]) - r["seconds"] * 1_000_000) / 1e6)
    got = {d: (a, b) for d, a, b in rows(reading_jobs.approx_arrival_lag_quantiles_per_day(spark, case["dir"]))}
    assert set(got) == set(lags)
    for d, v in lags.items():
        rounded = [round(x, 3) for x in v]
        assert _rank_ok(rounded, round(got[d][0], 3), 0.5, 0.01)
        assert _rank_ok(rounded, round(got[d][1], 3), 0.99, 0.01)


def test_anomaly_scores(spark, sf001):
    scored = reading_jobs.temperature_anomaly_scores(spark, sf001)
    assert scored.count() == reading_jobs.readings_per_device(spark, sf001).agg(F.sum("n_readings")).first()[0]
    flagged = scored.where("is_anomaly").collect()
    assert all(abs(r.z_score) > 3 for r in flagged)


def test_location_clusters(spark, sf001):
    clusters = reading_jobs.device_location_clusters(spark, sf001, k=4)
    got = clusters.collect()
    devices = {r.deviceId for r in reading_jobs.readings_per_device(spark, sf001).collect()}
    assert {r.deviceId for r in got} <= devices and len(got) == len({r.deviceId for r in got})
    assert {r.cluster for r in got} <= set(range(4))
    for r in got:
        assert -90 <= r.center_latitude <= 90 and -180 <= r.center_longitude <= 180
    # every device is nearer (on the sphere) to its own centre than to any other
    centres = {r.cluster: (r.center_latitude, r.center_longitude) for r in got}

    def dist(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (*a, *b))
        return math.acos(max(-1.0, min(1.0, math.sin(la1) * math.sin(la2) + math.cos(la1) * math.cos(la2) * math.cos(lo1 - lo2))))

    for r in got:
        here = (float(r.latitude), float(r.longitude))
        own = dist(here, centres[r.cluster])
        assert all(own <= dist(here, c) + 1e-6 for c in centres.values())


def test_anomaly_scores_find_injected_spikes(spark):
    from thermowire.operators.anomaly import anomaly_scores

    # Made-up readings: two devices with steady temperatures, and spikes
    # injected at known seconds.
    rows_ = []
    for device, base in (("a", 20), ("b", -10)):
        for i in range(400):
            rows_.append((f"{device}{i}", device, f"t{i}", base + (i % 5) - 2, i))
    spikes = {("a", 100): 90, ("a", 300): -60, ("b", 7): 40}
    rows_ = [(k, d, t, spikes.get((d, s), temp), s) for k, d, t, temp, s in rows_]
    readings = spark.createDataFrame(rows_, "id string, deviceId string, time string, temperature int, epoch_seconds bigint")
    flagged = {(r.deviceId, r.id) for r in anomaly_scores(readings).where("is_anomaly").collect()}
    assert flagged == {("a", "a100"), ("a", "a300"), ("b", "b7")}


def test_location_clusters_recover_regions(spark):
    from thermowire.operators.clustering import location_clusters

    # Made-up devices around three far-apart places, one reading each.
    places = {"riga": (56.95, 24.1), "lima": (-12.05, -77.04), "perth": (-31.95, 115.86)}
    data = []
    for name, (lat, lon) in places.items():
        for i in range(10):
            data.append((f"{name}-{i}", str(lat + (i % 3) * 0.1), str(lon - (i % 4) * 0.1), i))
    readings = spark.createDataFrame(data, "deviceId string, latitude string, longitude string, epoch_seconds bigint")
    got = location_clusters(readings, k=3).collect()
    by_place = {}
    for r in got:
        by_place.setdefault(r.deviceId.split("-")[0], set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_place.values())
    assert len({next(iter(c)) for c in by_place.values()}) == 3


def test_anomaly_scores_follow_the_time_of_day(spark):
    from thermowire.operators.anomaly import anomaly_scores

    # Made-up device: about 10 degrees at 02:00-03:00 UTC and 30 at 12:00-13:00,
    # 60 readings in each hour; one 30-degree reading at night.
    rows_ = []
    for i in range(60):
        rows_.append((f"n{i}", "d", "t", 10 + (i % 3) - 1, 2 * 3600 + i * 60))
        rows_.append((f"m{i}", "d", "t", 30 + (i % 3) - 1, 12 * 3600 + i * 60))
    rows_.append(("odd", "d", "t", 30, 2 * 3600 + 30))
    readings = spark.createDataFrame(rows_, "id string, deviceId string, time string, temperature int, epoch_seconds bigint")
    scored = {r.id: r for r in anomaly_scores(readings).collect()}
    assert scored["odd"].is_anomaly
    assert not any(r.is_anomaly for k, r in scored.items() if k != "odd")


def test_devices_without_a_usable_location_have_no_cluster(spark):
    from thermowire.operators.clustering import location_clusters

    # Made-up devices, two of them with coordinates that are no numbers.
    places = [("a", "10", "10"), ("b", "-40", "100"), ("c", "north", "1"), ("d", "NaN", "1"), ("e", None, None)]
    readings = spark.createDataFrame([(*p, 1) for p in places], "deviceId string, latitude string, longitude string, epoch_seconds long")
    got = {r["deviceId"]: r["cluster"] for r in location_clusters(readings, k=2).collect()}
    assert {d for d, c in got.items() if c is not None} == {"a", "b"} and set(got) == set("abcde")
