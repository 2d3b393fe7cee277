"""Cell exports of the wide-column store."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from thermowire.operators.cells import from_cells, incomplete_rows, key_mismatches, rekey_to_utc, store_vs_table, to_cells
from thermowire.schema import CELLS_SCHEMA

# A made-up reading row and made-up store cells for the tests below.
READING = ("K1", "dev-a", 21, "24.1", "56.95", "2018-11-20T00:00:00Z", '{"data":1}')
COLS = "id string, deviceId string, temperature int, longitude string, latitude string, time string, json string"


def test_to_cells_layout(spark):
    df = spark.createDataFrame([READING, ("K2", "dev-b", -5, "x", "y", "t", "j")], COLS)
    cells = to_cells(df)
    got = {(r.id, r.family, r.qualifier): bytes(r.value).hex().upper() for r in cells.collect()}
    assert len(got) == 12
    assert got[("K1", "t", "te")] == "00000015" and got[("K2", "t", "te")] == "FFFFFFFB"
    assert got[("K1", "t", "de")] == "dev-a".encode().hex().upper()
    assert {q for (_, f, q) in got if f == "r"} == {"json"}
    assert {q for (_, f, q) in got if f == "t"} == {"de", "te", "lo", "la", "ts"}


def test_to_cells_refuses_other_types(spark):
    df = spark.createDataFrame([("K", 1.5)], "id string, x double")
    with pytest.raises(TypeError, match="double"):
        to_cells(df)


def test_round_trip(spark):
    df = spark.createDataFrame([READING], COLS)
    cells = to_cells(df).select(F.col("id").alias("row_key"), "family", "qualifier", "value", F.lit(1).cast("long").alias("version"))
    assert rows(from_cells(cells)) == [READING]


def _cells(spark, items):
    return spark.createDataFrame(items, CELLS_SCHEMA)


def test_versions_missing_and_bad_cells(spark):
    te = lambda v: int(v).to_bytes(4, "big", signed=True)
    items = [
        ("A", "t", "de", b"dev", 1), ("A", "t", "te", te(5), 1), ("A", "t", "te", te(-7), 3), ("A", "t", "te", te(5), 1),
        ("A", "t", "lo", b"1", 1), ("A", "t", "la", b"2", 1), ("A", "t", "ts", b"2025-06-01T00:00:00Z", 1),
        ("A", "r", "json", b"{}", 1),
        ("B", "t", "de", b"dev", 1), ("B", "t", "te", bytes(8), 2), ("B", "t", "fw", b"v2", 1),
    ]
    got = {r.id: r for r in from_cells(_cells(spark, items)).collect()}
    assert got["A"].temperature == -7 and got["A"].deviceId == "dev"
    assert got["B"].temperature is None and got["B"].time is None
    bad = rows(incomplete_rows(_cells(spark, items)))
    assert bad == [("B", ["r:json", "t:la", "t:lo", "t:ts"], True, ["t:fw"])]


def test_key_mismatch_and_rekey(spark):
    rows_df = spark.createDataFrame(
        [
            ("FE53CCC05D99C228678FC4A447FC3263", "dev-a", 1, "x", "y", "2018-11-20T00:00:00Z", "{}", 1),
            ("fe53ccc05d99c228678fc4a447fc3263", "dev-a", 2, "x", "y", "2018-11-20T00:00:00Z", "{}", 2),
            ("OTHER", "dev-a", 3, "x", "y", "2018-11-20T02:00:00+02:00", "{}", 3),
            ("NOTIME", "dev-a", 4, "x", "y", None, "{}", 4),
        ],
        COLS + ", version bigint",
    )
    mism = rows(key_mismatches(rows_df.drop("version")))
    other = hashlib.md5(b"dev-a_2018-11-20T02:00:00+02:00").hexdigest().upper()
    assert mism == [("NOTIME", None), ("OTHER", other),
                    ("fe53ccc05d99c228678fc4a447fc3263", "FE53CCC05D99C228678FC4A447FC3263")]
    rekeyed = rows(rekey_to_utc(rows_df), ["id", "temperature", "time"])
    assert rekeyed == [("FE53CCC05D99C228678FC4A447FC3263", 3, "2018-11-20T00:00:00Z")]


def test_store_vs_table(spark):
    store = spark.createDataFrame([("A", 1), ("B", 2), ("C", None)], "id string, temperature int")
    table = spark.createDataFrame([("B", 3), ("C", 4), ("D", 5), ("A", 1)], "id string, temperature int")
    got = rows(store_vs_table(store, table))
    assert got == [("B", "different", 2, 3), ("C", "different", None, 4), ("D", "topic_only", None, 5)]
