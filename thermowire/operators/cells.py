"""Cell exports of a wide-column store: one row per (row key, family, qualifier).

A stored reading is six cells: ``t:de, t:te, t:lo, t:la, t:ts`` (parsed
fields under short names) and ``r:json`` (the raw message).  Text is UTF-8;
``te`` is a 4-byte big-endian signed int.  Each cell may exist in several
versions; the highest version wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermowire.functions import (
    be_bytes_to_int,
    be_bytes_to_long,
    int_to_be_bytes,
    long_to_be_bytes,
    row_key,
    time_text,
    time_text_to_epoch,
    utf8_text,
)
from thermowire.operators.families import rename_columns
from thermowire.operators.resolve import latest_per_key
from thermowire.schema import PARSED_FAMILY, RAW_COLUMNS, RAW_FAMILY, SHORT_NAMES

# The six cells of a reading, as family:qualifier, with the SQL column each maps to.
CELL_COLUMNS = {
    "t:de": "deviceId",
    "t:te": "temperature",
    "t:lo": "longitude",
    "t:la": "latitude",
    "t:ts": "time",
    "r:json": "json",
}


def cell_bytes(column: str, dtype: T.DataType) -> Column:
    """A column's value as cell bytes: UTF-8 text, 4-byte int or 8-byte long.

    Any other type raises ``TypeError`` when the plan is built.
    """
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        return F.encode(c, "UTF-8")
    if isinstance(dtype, T.IntegerType):
        return int_to_be_bytes(c)
    if isinstance(dtype, T.LongType):
        return long_to_be_bytes(c)
    raise TypeError(f"no cell encoding for column {column!r} of type {dtype.simpleString()}")


def to_cells(df: DataFrame, key: str = "id", raw: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """``id, family, qualifier, value``: one cell per non-key column of each row.

    Columns are renamed to their short storage names first; ``raw`` columns
    go to family ``r`` and the rest to ``t``.  Built with one ``inline`` of
    an array of structs, a narrow per-row expansion with no shuffle.
    """
    short = rename_columns(df, {k: v for k, v in SHORT_NAMES.items() if k in df.columns})
    cells = []
    for field in short.schema.fields:
        if field.name == key:
            continue
        family = RAW_FAMILY if field.name in raw else PARSED_FAMILY
        cells.append(
            F.struct(
                F.lit(family).alias("family"),
                F.lit(field.name).alias("qualifier"),
                cell_bytes(field.name, field.dataType).alias("value"),
            )
        )
    return short.select(F.col(key).alias("id"), F.inline(F.array(*cells)))


def key_range(key: Column, ranges: int) -> Column:
    """Which of ``ranges`` equal stretches of all digests the row key lies in, from 0 on.

    Digests are spread evenly, so the stretches hold about equally many rows,
    and where they begin does not depend on the data.
    """
    return F.floor(F.conv(F.left(key, F.lit(8)), 16, 10).cast("long") * ranges / 2**32).cast("int")


def _winning(cell: str) -> tuple[Column, Column]:
    family, qualifier = cell.split(":")
    match = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    version = F.when(match, F.col("version"))
    return F.max_by(F.col("value"), version), F.max(version)


def from_cells(cells: DataFrame, with_versions: bool = False) -> DataFrame:
    """Rebuild typed rows from cells, as the store's SQL mapping presents them.

    One row per distinct ``row_key`` (kept as given) as ``id``.  For each
    cell the highest version wins; identical repeated cells change nothing.
    ``te`` is read as a 4-byte big-endian int (null for any other length),
    the rest as UTF-8 text; a missing cell gives null, unknown cells are
    ignored.  One aggregation keyed by the (hash-spread) row key does the
    pivot.  ``with_versions`` adds ``version``, the newest winning cell's
    version.
    """
    aggs = []
    versions = []
    for cell, column in CELL_COLUMNS.items():
        value, version = _winning(cell)
        aggs.append(value.alias(column))
        versions.append(version.alias(f"_v_{column}"))
    rows = cells.groupBy("row_key").agg(*aggs, *versions)
    out = [
        F.col("row_key").alias("id"),
        utf8_text(F.col("deviceId")).alias("deviceId"),
        be_bytes_to_int(F.col("temperature")).alias("temperature"),
        utf8_text(F.col("longitude")).alias("longitude"),
        utf8_text(F.col("latitude")).alias("latitude"),
        utf8_text(F.col("time")).alias("time"),
        utf8_text(F.col("json")).alias("json"),
    ]
    if with_versions:
        out.append(F.greatest(*[F.col(f"_v_{c}") for c in CELL_COLUMNS.values()]).alias("version"))
    return rows.select(*out)


def parse_mapping(mapping: str, columns: str) -> list[tuple[T.StructField, str, bool]]:
    """Each column of the DDL text ``columns`` with its cell and whether that holds a binary number.

    ``mapping`` has one entry per column, comma-separated: ``:key`` for the
    row key, else ``family:qualifier``, with ``#b`` behind it for numbers.
    """
    entries, fields = [entry.strip() for entry in mapping.split(",")], T.StructType.fromDDL(columns).fields
    if len(entries) != len(fields):
        raise ValueError(f"the mapping has {len(entries)} entries for {len(fields)} columns")
    return [(field, entry.removesuffix("#b"), entry.endswith("#b")) for field, entry in zip(fields, entries)]


def map_cells(cells: DataFrame, mapping: str, columns: str) -> DataFrame:
    """A cell export as a typed table through a caller's own mapping (see :func:`parse_mapping`).

    One row per distinct ``row_key``, even without a mapped cell.  The
    highest version of each cell counts; a missing cell gives null.  A
    binary number must be 4 bytes long, or 8 for a ``bigint`` column, else
    it is null too.
    """
    entries = parse_mapping(mapping, columns)
    names = sorted({cell for _, cell, _ in entries} - {":key"})
    rows = cells.groupBy("row_key").agg(F.lit(0), *[_winning(cell)[0].alias(f"cell_{i}") for i, cell in enumerate(names)])

    def value(field: T.StructField, cell: str, binary: bool) -> Column:
        if cell == ":key":
            return F.col("row_key")
        raw = F.col(f"cell_{names.index(cell)}")
        if not binary:
            return utf8_text(raw)
        return be_bytes_to_long(raw) if isinstance(field.dataType, T.LongType) else be_bytes_to_int(raw)

    return rows.select(*[value(*entry).cast(entry[0].dataType).alias(entry[0].name) for entry in entries])


def map_readings(readings: DataFrame, mapping: str, columns: str) -> DataFrame:
    """The reading table under a caller's own mapping; cells that readings do not have are null."""
    known = {":key": "id"} | CELL_COLUMNS
    return readings.select(*[
        (F.col(known[cell]) if cell in known else F.lit(None)).cast(field.dataType).alias(field.name)
        for field, cell, _ in parse_mapping(mapping, columns)])


def incomplete_rows(cells: DataFrame) -> DataFrame:
    """``row_key, missing, bad_te, extra`` for rows lacking a cell, with a bad ``te`` or unknown cells.

    ``missing`` and ``extra`` are sorted ``family:qualifier`` names;
    ``bad_te`` is true when the winning ``t:te`` cell is not exactly 4 bytes.
    """
    name = F.concat(F.col("family"), F.lit(":"), F.col("qualifier"))
    known = name.isin(list(CELL_COLUMNS))
    te_version = F.when(name == "t:te", F.col("version"))
    per_row = cells.groupBy("row_key").agg(
        *[F.max(name == cell).alias(f"_has_{i}") for i, cell in enumerate(CELL_COLUMNS)],
        F.max_by(F.octet_length("value"), te_version).alias("_te_len"),
        F.array_sort(F.collect_set(F.when(~known, name))).alias("extra"),
    )
    missing = F.array_sort(
        F.array_compact(
            F.array(*[F.when(~F.col(f"_has_{i}"), F.lit(cell)) for i, cell in enumerate(CELL_COLUMNS)])
        )
    )
    bad_te = F.coalesce(F.col("_te_len") != 4, F.lit(False))
    result = per_row.select("row_key", missing.alias("missing"), bad_te.alias("bad_te"), "extra")
    return result.where((F.size("missing") > 0) | F.col("bad_te") | (F.size("extra") > 0))


def key_mismatches(rows: DataFrame) -> DataFrame:
    """``id, expected_id`` for rows whose key is not the digest of their own device and time text."""
    expected = row_key(F.col("deviceId"), F.col("time"))
    return rows.select("id", expected.alias("expected_id")).where(
        F.col("expected_id").isNull() | (F.col("id") != F.col("expected_id"))
    )


def rekey_to_utc(rows: DataFrame) -> DataFrame:
    """Rewrite rows keyed under other zones to UTC time text and recomputed ids.

    Expects :func:`from_cells` output with ``version``.  Rows without device
    or with a time that is not ``yyyy-MM-ddTHH:mm:ss`` plus ``Z`` or an
    offset are dropped.  When several rows reach one id, the row whose
    newest winning cell has the highest version wins (ties to the greater
    original key).
    """
    seconds = time_text_to_epoch(F.col("time"))
    utc = rows.where(F.col("deviceId").isNotNull()).withColumn("_s", seconds).where(F.col("_s").isNotNull())
    utc = utc.withColumn("time", time_text(F.col("_s"))).where(F.col("time").isNotNull())
    utc = utc.withColumn("_old_id", F.col("id")).withColumn("id", row_key(F.col("deviceId"), F.col("time")))
    winners = latest_per_key(utc, ["id"], ["version", "_old_id"])
    return winners.select("id", "deviceId", "temperature", "longitude", "latitude", "time", "json")


def store_vs_table(store_rows: DataFrame, readings: DataFrame) -> DataFrame:
    """``id, side, store_temperature, topic_temperature`` for ids on one side only or with different temperatures."""
    s = store_rows.select("id", F.col("temperature").alias("store_temperature"), F.lit(True).alias("_s"))
    r = readings.select("id", F.col("temperature").alias("topic_temperature"), F.lit(True).alias("_r"))
    both = s.join(r, "id", "full_outer")
    side = (
        F.when(F.col("_r").isNull(), F.lit("store_only"))
        .when(F.col("_s").isNull(), F.lit("topic_only"))
        .when(~F.col("store_temperature").eqNullSafe(F.col("topic_temperature")), F.lit("different"))
    )
    return both.select("id", side.alias("side"), "store_temperature", "topic_temperature").where(
        F.col("side").isNotNull()
    )
