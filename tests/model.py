"""A plain-Python model of the reading jobs, written without Spark, to check them against.

It reads the input tables with pyarrow and follows the rules row by row:
slow, obviously correct on small tables, and independent of the library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

EPOCH_MIN = -62135596800
EPOCH_MAX = 253402300799
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
UTC = dt.timezone.utc


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def java_double_text(x: float) -> str:
    """A double as Java's ``Double.toString`` writes it (what a JSON number becomes as text)."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    digits = list(digits)
    while len(digits) > 1 and digits[-1] == 0:
        digits.pop()
        exp += 1
    point = len(digits) + exp  # digits before the decimal point
    if 1e-3 <= abs(x) < 1e7:
        text = "".join(map(str, digits))
        if point <= 0:
            body = "0." + "0" * (-point) + text
        elif point >= len(digits):
            body = text + "0" * (point - len(digits)) + ".0"
        else:
            body = text[:point] + "." + text[point:]
    else:
        body = f"{digits[0]}." + ("".join(map(str, digits[1:])) or "0") + f"E{point - 1}"
    return ("-" if sign else "") + body


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return java_double_text(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def as_int(value, lo, hi):
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if lo <= value <= hi else None


def decode(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def parse(text: str | None):
    """``(has_data, deviceId, latitude, longitude, temperature, time)`` of a payload."""
    empty = (False, None, None, None, None, None)
    if text is None:
        return empty
    body = text.lstrip(" \t\r\n")
    if not body:
        return empty
    try:
        obj, _ = json.JSONDecoder().raw_decode(body)
    except ValueError:
        return empty
    if not isinstance(obj, dict) or not isinstance(obj.get("data"), dict):
        return empty
    data = obj["data"]
    loc = data.get("location")
    loc = loc if isinstance(loc, dict) else {}
    return (
        True,
        as_text(data.get("deviceId")),
        as_text(loc.get("latitude")),
        as_text(loc.get("longitude")),
        as_int(data.get("temperature"), INT_MIN, INT_MAX),
        as_int(data.get("time"), LONG_MIN, LONG_MAX),
    )


def reason_of(has_data, device, lat, lon, temp, time) -> str | None:
    if not has_data:
        return "data"
    for name, v in (("deviceId", device), ("latitude", lat), ("longitude", lon), ("temperature", temp), ("time", time)):
        if v is None:
            return name
    if not EPOCH_MIN <= time <= EPOCH_MAX:
        return "time"
    return None


def time_text(seconds: int, zone: str = "UTC") -> str:
    moment = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=seconds)
    if zone == "UTC":
        local = moment
    else:
        from zoneinfo import ZoneInfo

        local = moment.astimezone(ZoneInfo(zone))
    wall = (f"{local.year:04d}-{local.month:02d}-{local.day:02d}"
            f"T{local.hour:02d}:{local.minute:02d}:{local.second:02d}")
    if zone == "UTC":
        return wall + "Z"
    off = int(local.utcoffset().total_seconds())
    off_min = abs(off) // 60
    suffix = "Z" if abs(off) < 60 else ("-" if off < 0 else "+") + f"{off_min // 60:02d}:{off_min % 60:02d}"
    return wall + suffix


def row_key(device: str, text: str) -> str:
    return hashlib.md5((device + "_" + text).encode("utf-8")).hexdigest().upper()


def micros(ts: dt.datetime) -> int:
    return (ts - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


def checked_messages(records: list[dict], zone: str = "UTC") -> list[dict]:
    """Every record with its parse, reason and (when accepted) time text, id and day."""
    out = []
    for r in records:
        text = decode(r["value"])
        has_data, device, lat, lon, temp, time = parse(text)
        reason = reason_of(has_data, device, lat, lon, temp, time)
        row = dict(topic=r["topic"], partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"],
                   json=text, deviceId=device, latitude=lat, longitude=lon, temperature=temp, seconds=time,
                   reason=reason)
        if reason is None:
            row["time"] = time_text(time, zone)
            row["id"] = row_key(device, row["time"])
            row["day"] = dt.date.fromisoformat(row["time"][:10])
        out.append(row)
    return out


def accepted(records: list[dict], zone: str = "UTC") -> list[dict]:
    return [r for r in checked_messages(records, zone) if r["reason"] is None]


def resolve(rows: list[dict], order) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in rows:
        cur = best.get(r["id"])
        if cur is None or order(r) > order(cur):
            best[r["id"]] = r
    return best


def topic_order(r: dict):
    return (micros(r["timestamp"]), r["partition"], r["offset"])


def readings(records: list[dict], zone: str = "UTC") -> dict[str, dict]:
    """The keyed reading table: id -> winning accepted record."""
    return resolve(accepted(records, zone), topic_order)


def by_device(rows) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for r in rows:
        groups[r["deviceId"]].append(r)
    return groups


def backfill_checked(rows: list[dict]) -> list[dict]:
    out = []
    for r in rows:
        reason = reason_of(True, r["deviceId"], r["latitude"], r["longitude"], r["temperature"], r["time"])
        out.append(dict(r, reason=reason))
    return out


def envelope(device, lat, lon, temp, seconds) -> str:
    data = {"deviceId": device, "location": {"latitude": lat, "longitude": lon}, "temperature": temp, "time": seconds}
    return json.dumps({"data": data}, separators=(",", ":"), ensure_ascii=False)


def backfill_readings(rows: list[dict]) -> dict[str, dict]:
    keyed = []
    for r in backfill_checked(rows):
        if r["reason"] is not None:
            continue
        text = time_text(r["time"])
        keyed.append(dict(id=row_key(r["deviceId"], text), deviceId=r["deviceId"], temperature=r["temperature"],
                          longitude=r["longitude"], latitude=r["latitude"], time=text,
                          json=envelope(r["deviceId"], r["latitude"], r["longitude"], r["temperature"], r["time"]),
                          day=dt.date.fromisoformat(text[:10]), seconds=r["time"], reading_no=r["reading_no"]))
    return resolve(keyed, lambda r: r["reading_no"])
