"""Episodes above a limit, the hourly grid and the fate of records, on a few made-up readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import T0, envelope, messages_df, rows
from thermowire.operators import audit, rollups
from thermowire.operators.ingest import accepted_readings

DAY = 86_400


def readings(spark, points, device: str = "d"):
    made = spark.createDataFrame([(device, s, t) for s, t in points], "deviceId string, epoch_seconds long, temperature int")
    return made.withColumn("day", F.to_date(F.date_from_unix_date(F.floor(F.col("epoch_seconds") / DAY).cast("int"))))


def found(spark, points) -> list[tuple]:
    """Episodes as days since 1970 (start, end, peak), number of readings and highest temperature."""
    def days(text: str) -> float:
        return (dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S") - dt.datetime(1970, 1, 1)).total_seconds() / DAY

    got = rollups.excursions_above(readings(spark, [(int(d * DAY), t) for d, t in points]), 30).collect()
    return sorted((days(r["start_time"]), days(r["end_time"]), r["n_readings"], r["peak_temperature"], days(r["peak_time"])) for r in got)


def test_episodes_cross_days_and_end_at_the_limit(spark):
    assert found(spark, [(0.5, 31), (1.5, 40), (3.25, 40), (3.5, 32)]) == [(0.5, 3.5, 4, 40, 1.5)]
    assert found(spark, [(0.5, 31), (1.5, 30), (2.5, 33)]) == [(0.5, 0.5, 1, 31, 0.5), (2.5, 2.5, 1, 33, 2.5)]
    assert found(spark, [(0.25, 10), (0.5, 31), (0.75, 20), (0.875, 35), (1.25, 36), (1.5, 9), (1.625, 50), (1.75, 8)]) == [
        (0.5, 0.5, 1, 31, 0.5), (0.875, 1.25, 2, 36, 1.25), (1.625, 1.625, 1, 50, 1.625)]
    assert found(spark, [(-1.5, 31), (-0.5, 31), (0.5, 0)]) == [(-1.5, -0.5, 2, 31, -1.5)]
    assert found(spark, [(0.5, 30)]) == []


def test_hours_are_interpolated_between_readings(spark):
    def series(points) -> list[tuple]:
        got = rollups.hourly_series(readings(spark, points)).select(F.unix_seconds("hour").alias("s"), "temperature", "gap_seconds")
        return rows(got)

    assert series([(2700, 10), (4500, 14)]) == [(3600, 12.0, 1800)]
    assert series([(0, 5), (60, 7), (7200, 9), (7201, 0)]) == [(0, 5.0, 0), (3600, 7 + 2 * 3540 / 7140, 7140), (7200, 9.0, 0)]
    assert series([(60, 7), (120, 8)]) == []
    assert series([(-3600, -2147483648), (3600, 2147483647)]) == [(-3600, -2147483648.0, 0), (0, -0.5, 7200), (3600, 2147483647.0, 0)]
    years = series([(0, 0), (3600 * 2500, 2500)])
    assert [(s // 3600, round(t, 6)) for s, t, _ in years] == [(k, float(k)) for k in range(2501)]


def test_records_are_traced_to_the_one_that_is_stored(spark):
    same = envelope("d", "1", "2", 20, 100)
    topic = messages_df(spark, [same, same + " ", "no json", None, same, envelope("D", "1", "2", 20, 100)])
    got = audit.trace_records(topic).select("offset", "fate", "stored_offset")
    assert rows(got) == [(0, "repeated", 4), (1, "replaced", 4), (2, "rejected", None), (3, "rejected", None), (4, "stored", 4), (5, "stored", 5)]


def test_figures_change_when_messages_come_after_the_day(spark):
    noon = int(T0.timestamp()) + DAY // 2
    end = T0 + dt.timedelta(days=1)
    in_time = messages_df(spark, [envelope(d, "1", "2", 20, noon) for d in "abc"], timestamp=end - dt.timedelta(microseconds=1))
    late = messages_df(spark, [envelope("a", "1", "2", 15, noon), envelope("b", "1", "2", 20, noon), envelope("e", "1", "2", 1, noon)],
                       start_offset=10, timestamp=end)
    got = audit.figures_to_reissue(accepted_readings(in_time.union(late))).drop("day")
    assert rows(got) == [("a", 20, 15, 1, 1), ("e", None, 1, 0, 1)]
