"""Nearest devices against a comparison of all pairs, on made-up places: crowds, remote devices, poles and the date line."""

from __future__ import annotations

import math
import random

from thermowire.operators.neighbours import nearest_devices


def distance(a: tuple, b: tuple) -> float:
    (n1, e1), (n2, e2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((n1 - n2) / 2) ** 2 + math.cos(n1) * math.cos(n2) * math.sin((e1 - e2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def compare(spark, places: dict[str, tuple]) -> None:
    rows = [(name, str(lat), str(lon), 0) for name, (lat, lon) in places.items()] + [("x", "NaN", "0", 0), ("y", "91", "0", 0), ("z", "?", "0", 0)]
    found = {}
    for r in nearest_devices(spark.createDataFrame(rows, "deviceId string, latitude string, longitude string, epoch_seconds long")).collect():
        found.setdefault(r["deviceId"], {})[r["rank"]] = (r["neighbour"], r["distance_km"])
    assert set(found) == (set(places) if len(places) > 1 else set())
    for name, near in found.items():
        best = sorted((distance(places[name], p), other) for other, p in places.items() if other != name)[:5]
        assert sorted(near) == list(range(1, len(best) + 1))
        for rank, (km, other) in enumerate(best, 1):
            neighbour, got = near[rank]
            assert neighbour != name and abs(got - km) < 1e-6 and abs(distance(places[name], places[neighbour]) - km) < 1e-6
            assert km > 0 or neighbour == other


def test_neighbours_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    places = {f"crowd{k}": (50 + rng.gauss(0, 1e-3), 10 + rng.gauss(0, 1e-3)) for k in range(150)}
    places |= {f"wide{k}": (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for k in range(60)}
    places |= {f"same{k}": (-30.5, 20.25) for k in range(12)}
    places |= {"west": (0.0, -180.0), "east": (0.0, 180.0), "pole": (90.0, 0.0), "pole too": (90.0, 77.0), "zero": (0.0, 0.0), "Zero": (-0.0, 0.0)}
    compare(spark, places)


def test_few_devices_have_few_neighbours(spark):
    compare(spark, {"a": (1.0, 1.0), "b": (-60.0, 170.0), "c": (1.0, 1.0)})
    compare(spark, {"a": (1.0, 1.0)})
    compare(spark, {})
