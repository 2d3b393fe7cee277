"""Messages read as JSON without a schema: which fields they carry, and faults that can be undone.

Spark's own schema-free type takes no object that repeats a field name and
does not tell ``1.0`` from an integer, so a small decoder reads the text in
Arrow batches.  The inventory is counted within each task; only new messages
that failed validation are ever repaired.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowire.functions import EPOCH_MAX, EPOCH_MIN, utf8_text
from thermowire.schema import LEAVES

#: Field paths that ingest reads.
KNOWN_PATHS = ("data", "data.location", *[f"data.{'location.' if leaf in ('latitude', 'longitude') else ''}{leaf}" for leaf in LEAVES])
#: Different fields that a task counts before it passes them on.
MOST_FIELDS = 100_000


class Fields(tuple):
    """A JSON object: its (name, value) pairs in order, repeated names included."""


class Integer(str):
    """The text of a number without fraction or exponent."""


class Number(str):
    """The text of any other number."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def new_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(object_pairs_hook=Fields, parse_int=Integer, parse_float=Number, parse_constant=_refuse)


def first_value(text: str | None, decoder: json.JSONDecoder | None = None) -> Any:
    """The JSON value that ``text`` starts with, whatever follows it; None if there is no complete one."""
    try:
        return (decoder or new_decoder()).raw_decode((text or "").lstrip(" \t\n\r"))[0]
    except (ValueError, RecursionError):
        return None


def type_of(value: Any) -> str:
    for kind, name in ((Integer, "integer"), (Number, "number"), (str, "string"), (bool, "boolean"), (Fields, "object"), (list, "array")):
        if isinstance(value, kind):
            return name
    return "null"


def field_types(message: Fields) -> set[tuple[str, str]]:
    """Path and type of every field; objects are entered, arrays are not."""
    found, left = set(), [("", message)]
    while left:
        around, fields = left.pop()
        for name, value in fields:
            found.add((around + name, type_of(value)))
            if isinstance(value, Fields):
                left.append((f"{around}{name}.", value))
    return found


def schema_drift(messages: DataFrame) -> DataFrame:
    """``path, type, n_messages, known``: the fields of all messages that start with a complete JSON object.

    ``known`` marks the fields that ingest reads.  A field repeated within a
    message counts once; replayed messages count each.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[str, str]] = Counter()
        decoder = new_decoder()

        def counted() -> pa.RecordBatch:
            paths = [path.encode("utf-8", "replace").decode() for path, _ in found]
            return pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array([kind for _, kind in found], pa.string()), pa.array(found.values(), pa.int64())],
                ["path", "type", "n"])

        for batch in batches:
            for text in batch.column("json"):
                message = first_value(text.as_py(), decoder)
                if isinstance(message, Fields):
                    found.update(field_types(message))
                if len(found) > MOST_FIELDS:
                    yield counted()
                    found.clear()
        yield counted()

    texts = messages.select(utf8_text(F.col("value")).alias("json"))
    counts = texts.mapInArrow(count, "path string, type string, n long").groupBy("path", "type").agg(F.sum("n").alias("n_messages"))
    return counts.select("path", "type", "n_messages", F.col("path").isin(list(KNOWN_PATHS)).alias("known"))


def _ascii_lower(name: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), name)


def _field(fields: Any, name: str) -> list[Any]:
    """The value of ``name``, or of the only field that differs from it just in ASCII case; none if absent."""
    if not isinstance(fields, Fields):
        return []
    exact = [value for key, value in fields if key == name]
    alike = [value for key, value in fields if _ascii_lower(key) == _ascii_lower(name)]
    return exact[-1:] or (alike if len(alike) == 1 else [])


def _written(value: Any) -> str:
    if isinstance(value, (Integer, Number)):
        return str(value)
    if isinstance(value, Fields):
        return "{" + ",".join(f"{json.dumps(name)}:{_written(inner)}" for name, inner in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_written, value)) + "]"
    return json.dumps(value)


def _as_number(temperature: Any) -> Any:
    """A quoted whole number without its quotes."""
    quoted = type_of(temperature) == "string" and re.fullmatch("-?[0-9]{1,20}", temperature)
    return Integer(int(temperature)) if quoted else temperature


def _as_seconds(time: Any) -> Any:
    """Milliseconds as seconds, where the year would lie outside 0001 to 9999."""
    if isinstance(time, Integer) and len(time) < 25 and not EPOCH_MIN <= int(time) <= EPOCH_MAX:
        return Integer(int(time) // 1000)
    return time


def repaired_envelope(text: str | None) -> str | None:
    """``text`` as an envelope with its faults undone, or None if it holds no reading.

    The repairs: take the object out of an array that holds nothing else;
    accept a field name in other case where the right one is absent; read a
    quoted whole temperature as a number; read a time too large for seconds
    as milliseconds.  Only what ingest reads is kept.  The result must be
    validated again: most faults cannot be undone.
    """
    message = first_value(text)
    if isinstance(message, list) and len(message) == 1:
        message = message[0]
    for data in _field(message, "data"):
        if isinstance(data, Fields):
            location = [Fields((name, v) for name in ("latitude", "longitude") for v in _field(place, name)) for place in _field(data, "location")]
            reading = Fields([
                *[("deviceId", v) for v in _field(data, "deviceId")], *[("location", v) for v in location],
                *[("temperature", _as_number(v)) for v in _field(data, "temperature")], *[("time", _as_seconds(v)) for v in _field(data, "time")]])
            return _written(Fields([("data", reading)]))
    return None


def repaired_messages(rejected: DataFrame) -> DataFrame:
    """Rejected records (``topic, partition, offset, timestamp, json``) as topic records with repaired envelopes."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    repair = F.pandas_udf(lambda texts: pd.Series([repaired_envelope(text) for text in texts], dtype=object), "string")
    texts = rejected.withColumn("json", repair("json"))
    return texts.where(F.col("json").isNotNull()).select(
        F.lit(None).cast("binary").alias("key"), F.encode("json", "UTF-8").alias("value"), "topic", "partition", "offset", "timestamp",
        F.lit(0).alias("timestampType"))
