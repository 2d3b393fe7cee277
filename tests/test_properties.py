"""Property tests of the column functions against Python's own libraries."""

from __future__ import annotations

import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import model
from thermowire.functions import be_bytes_to_int, int_to_be_bytes, row_key, time_text, time_text_to_epoch

EPOCHS = st.integers(min_value=model.EPOCH_MIN + 86400 * 2, max_value=model.EPOCH_MAX - 86400 * 2)
ZONES = st.sampled_from(["UTC", "Europe/Riga", "America/New_York", "Asia/Kolkata", "Australia/Lord_Howe",
                         "America/St_Johns", "Pacific/Chatham"])


@settings(max_examples=5, deadline=None)
@given(st.lists(EPOCHS, min_size=50, max_size=50), ZONES)
def test_time_text_matches_zoneinfo(spark, seconds, zone):
    df = spark.createDataFrame([(s,) for s in seconds], "t bigint")
    got = [r[0] for r in df.select(time_text(F.col("t"), zone)).collect()]
    want = [model.time_text(s, zone) for s in seconds]
    assert got == want
    back = [r[0] for r in spark.createDataFrame([(g,) for g in got], "x string").select(
        time_text_to_epoch(F.col("x"))).collect()]
    # offsets with seconds (local mean time) are written to the minute, like the XXX pattern
    assert all(abs(b - s) < 60 for b, s in zip(back, seconds))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=30, max_size=30))
def test_row_key_matches_hashlib(spark, devices):
    text = "2025-06-01T00:00:00Z"
    df = spark.createDataFrame([(d,) for d in devices], "d string")
    got = [r[0] for r in df.select(row_key(F.col("d"), F.lit(text))).collect()]
    want = [hashlib.md5((d + "_" + text).encode("utf-8", errors="surrogatepass")).hexdigest().upper() for d in devices]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=50, max_size=50))
def test_int_bytes_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    out = df.select(int_to_be_bytes(F.col("v")).alias("b"), be_bytes_to_int(int_to_be_bytes(F.col("v"))).alias("r")).collect()
    assert [bytes(r.b) for r in out] == [v.to_bytes(4, "big", signed=True) for v in values]
    assert [r.r for r in out] == values


def test_model_time_text_matches_python_for_known_zone():
    moment = dt.datetime(2025, 6, 1, 3, 0, tzinfo=dt.timezone.utc)
    assert model.time_text(int(moment.timestamp()), "Europe/Riga") == "2025-06-01T06:00:00+03:00"
