"""Decoding topic records into flat typed readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermowire.functions import utf8_text
from thermowire.schema import ENVELOPE_SCHEMA


def decode_payload(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Turn the binary ``value`` into a text column ``json``; drop other source columns.

    ``keep`` names source columns to carry along (for example the arrival
    order ``timestamp, partition, offset``).
    """
    return df.select(*keep, utf8_text(F.col("value")).alias("json"))


def parse_envelope(df: DataFrame, schema: T.StructType = ENVELOPE_SCHEMA, column: str = "json",
                   alias: str = "envelope") -> DataFrame:
    """Parse ``column`` against a fixed schema and keep the text beside it.

    Unknown fields are ignored, a wrong-typed leaf becomes null, and input
    that does not parse gives a null struct.  The parse sits inside a
    one-element ``explode`` so that later filters on the parsed fields
    cannot be pushed below it and re-run the parser once per predicate.
    """
    parsed = F.explode(F.array(F.from_json(F.col(column), schema)))
    return df.select("*", parsed.alias(alias))


def _leaves(dtype: T.StructType, path: tuple[str, ...]) -> list[tuple[tuple[str, ...], str]]:
    out: list[tuple[tuple[str, ...], str]] = []
    for field in dtype.fields:
        here = path + (field.name,)
        if isinstance(field.dataType, T.StructType):
            out.extend(_leaves(field.dataType, here))
        else:
            out.append((here, field.name))
    return out


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace struct ``column`` by its leaves, depth first, at any depth.

    Each leaf is named by its last path segment.  Arrays and maps are leaves
    and stay as they are, so the number of rows never changes.  A leaf name
    that clashes with another leaf or with an existing column raises
    ``ValueError``.
    """
    dtype = df.schema[column].dataType
    if not isinstance(dtype, T.StructType):
        raise ValueError(f"column {column!r} is not a struct")
    leaves = _leaves(dtype, ())
    others = [c for c in df.columns if c != column]
    seen: dict[str, tuple[str, ...]] = {}
    for path, name in leaves:
        if name in seen or name in others:
            raise ValueError(f"flattening {column!r}: leaf name {name!r} clashes ({'.'.join(path)})")
        seen[name] = path
    exprs = []
    for c in df.columns:
        if c != column:
            exprs.append(F.col(c))
            continue
        for path, name in leaves:
            expr = F.col(column)
            for segment in path:
                expr = expr.getField(segment)
            exprs.append(expr.alias(name))
    return df.select(*exprs)


def parse_messages(messages: DataFrame,
                   keep: Sequence[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Decode, parse and flatten topic records, one output row per record.

    Output: ``keep`` columns, ``json``, ``has_data`` (an envelope object with
    a non-null ``data`` parsed) and the leaves ``deviceId, latitude,
    longitude, temperature, time`` (epoch seconds, unchecked).
    """
    decoded = decode_payload(messages, keep)
    parsed = parse_envelope(decoded)
    marked = parsed.withColumn("has_data", F.coalesce(F.col("envelope.data").isNotNull(), F.lit(False)))
    flat = flatten_struct(marked.withColumn("envelope", F.col("envelope.data")), "envelope")
    return flat.select(*keep, "json", "has_data", "deviceId", "latitude", "longitude", "temperature", "time")
