"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermowire.schema import TOPIC_SCHEMA

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def rows(df: DataFrame, cols: list[str] | None = None) -> list[tuple]:
    """Rows of ``df`` as sorted tuples (None sorts first)."""
    picked = df.select(*cols) if cols else df
    out = [tuple(r) for r in picked.collect()]
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))


def sort_tuples(values) -> list[tuple]:
    return sorted(values, key=lambda t: tuple((v is not None, v) for v in t))


def messages_df(spark: SparkSession, payloads, partition: int = 0, start_offset: int = 0,
                timestamp: dt.datetime = T0, topic: str = "temperatures") -> DataFrame:
    """Topic records from payloads (``str``, ``bytes`` or ``None``), in arrival order."""
    data = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        data.append((None, value, topic, partition, start_offset + i, timestamp, 0))
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def envelope(device, lat, lon, temp, seconds) -> str:
    import json

    return json.dumps(
        {"data": {"deviceId": device, "location": {"latitude": lat, "longitude": lon}, "temperature": temp,
                  "time": seconds}},
        separators=(",", ":"),
        ensure_ascii=False,
    )
