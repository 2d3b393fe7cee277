"""Questions over the resolved reading table built from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.operators import audit, rollups, sketches
from thermowire.operators.anomaly import anomaly_scores
from thermowire.operators.clustering import location_clusters
from thermowire.operators.ingest import accepted_readings
from thermowire.operators.neighbours import nearest_devices as nearest
from thermowire.plans import ingest_jobs, inputs
from thermowire.plans.ingest_jobs import readings
from thermowire.schema import TABLE_COLUMNS
from thermowire.sources.table import append_readings, compact_table, look_up, read_stored
from thermowire.sources.workspace import run_dir

# The calendar day the per-day reports look at by default.
REPORT_DAY = "2025-06-15"


def max_temperature_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest stored temperature per device."""
    return rollups.max_per_device(readings(spark, tables_dir))


def readings_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings (distinct seconds) per device."""
    return rollups.count_per_device(readings(spark, tables_dir))


def max_temperature_per_device_on_day(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Highest stored temperature per device on one calendar day."""
    return rollups.max_per_device_on_day(readings(spark, tables_dir), day)


def readings_per_device_on_day(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Stored readings per device on one calendar day."""
    return rollups.count_per_device_on_day(readings(spark, tables_dir), day)


def max_temperature_per_device_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily maximum temperature for every device and day it reported."""
    return rollups.max_per_device_per_day(readings(spark, tables_dir))


def readings_per_device_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of stored readings for every device and day."""
    return rollups.count_per_device_per_day(readings(spark, tables_dir))


def readings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings and reporting devices per day partition."""
    return rollups.readings_per_day(readings(spark, tables_dir))


def hourly_max_temperature_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum temperature and reading count per device and UTC hour."""
    return rollups.hourly_max_per_device(readings(spark, tables_dir))


def readings_in_time_range(spark: SparkSession, tables_dir: str, start: str = "2025-06-10T00:00:00Z",
                           end: str = "2025-06-12T12:00:00Z") -> DataFrame:
    """Stored readings with event time in ``[start, end)``."""
    return rollups.readings_in_range(readings(spark, tables_dir), start, end).select(*TABLE_COLUMNS)


def readings_on_day(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """All stored readings of one calendar day."""
    return rollups.filter_day(readings(spark, tables_dir), day).select(*TABLE_COLUMNS)


def latest_reading_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's stored reading with the latest event time."""
    return rollups.latest_per_device(readings(spark, tables_dir))


def device_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last stored time and number of reporting days per device."""
    return rollups.first_last_seen(readings(spark, tables_dir))


def top_devices_by_readings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most stored readings."""
    return rollups.top_devices(readings(spark, tables_dir), k)


def devices_silent_on_day(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Devices with stored readings but none on ``day``."""
    return rollups.silent_on_day(readings(spark, tables_dir), day)


def device_location_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose stored readings report more than one location."""
    return rollups.location_changes(readings(spark, tables_dir))


def coverage_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, stored and missing seconds, and the longest gap of each device's series."""
    return rollups.coverage_per_device(readings(spark, tables_dir))


def superseded_readings_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages that did not survive as stored readings, and conflicting seconds, per device."""
    return audit.superseded_per_device(accepted_readings(inputs.messages(spark, tables_dir)))


def arrival_lag_per_device(spark: SparkSession, tables_dir: str, late_seconds: float = 60.0) -> DataFrame:
    """Late messages and the largest arrival delay per device."""
    return audit.arrival_lag_per_device(accepted_readings(inputs.messages(spark, tables_dir)), late_seconds)


def approx_distinct_devices_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated reporting devices per day (HLL sketch)."""
    return sketches.approx_distinct_devices_per_day(readings(spark, tables_dir))


def approx_active_devices_over_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many devices reported within the last 7 and 28 days, for each day, from stored daily summaries alone."""
    path = run_dir(spark, "approx_active_devices_over_days")
    sketches.daily_device_sketches(readings(spark, tables_dir)).write.parquet(path)
    return sketches.devices_over_spans(spark.read.schema("day date, devices binary").parquet(path), (7, 28))


def look_up_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored readings of the device and second that each partition of the topic accepted last, to see whether ingest caught up."""
    root = run_dir(spark, "look_up_readings")
    accepted = accepted_readings(inputs.messages(spark, tables_dir))
    append_readings(accepted, f"{root}/appended")
    compact_table(spark, f"{root}/appended", f"{root}/table")
    newest = read_stored(spark, f"{root}/appended").groupBy("partition").agg(F.max_by(F.struct("deviceId", "epoch_seconds"), "offset").alias("key"))
    return look_up(spark, f"{root}/table", [tuple(row["key"]) for row in newest.collect()])


def approx_readings_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated stored readings per device, straight from accepted records."""
    return sketches.approx_readings_per_device(accepted_readings(inputs.messages(spark, tables_dir)))


def approx_temperature_quantiles_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of stored temperatures per device."""
    return sketches.approx_temperature_quantiles(readings(spark, tables_dir))


def approx_arrival_lag_quantiles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of arrival lag per event day."""
    return sketches.approx_arrival_lag_quantiles_per_day(accepted_readings(inputs.messages(spark, tables_dir)))


def device_location_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Devices grouped into ``k`` regions by k-means over their coordinates."""
    return location_clusters(readings(spark, tables_dir), k)


def temperature_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings scored against their device's learnt temperature profile."""
    return anomaly_scores(readings(spark, tables_dir))


def daily_temperature_summary_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, minimum, mean and maximum temperature per device and day."""
    return rollups.daily_summary_per_device(readings(spark, tables_dir))


def late_arrivals_per_day(spark: SparkSession, tables_dir: str, late_seconds: float = 60.0) -> DataFrame:
    """Accepted messages per event day and how many of them arrived late."""
    return audit.late_arrivals_per_day(accepted_readings(inputs.messages(spark, tables_dir)), late_seconds)


def off_globe_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored (device, location) pairs whose coordinates are not on the globe."""
    return rollups.off_globe_locations(readings(spark, tables_dir))


def daily_figures_to_reissue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures that late or replacing messages changed after the day's report was made."""
    return audit.figures_to_reissue(accepted_readings(inputs.messages(spark, tables_dir)))


def temperature_excursions(spark: SparkSession, tables_dir: str, limit: int = 30) -> DataFrame:
    """The episodes in which a device stayed above ``limit`` degrees."""
    return rollups.excursions_above(readings(spark, tables_dir), limit)


def regular_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's temperature on one common hourly grid."""
    return rollups.hourly_series(readings(spark, tables_dir))


def nearest_devices(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest neighbours of every device."""
    return nearest(readings(spark, tables_dir), k)


# DuckDB statements of what the jobs above return (see ``ingest_jobs.readings_sql``).
_R = ingest_jobs.READINGS_SQL
MAX_TEMPERATURE_PER_DEVICE_SQL = _R + "SELECT deviceId, max(temperature) AS max_temperature FROM readings GROUP BY deviceId"
READINGS_PER_DEVICE_SQL = _R + "SELECT deviceId, count(*) AS n_readings FROM readings GROUP BY deviceId"
MAX_TEMPERATURE_PER_DEVICE_ON_DAY_SQL = _R + (
    f"SELECT deviceId, max(temperature) AS max_temperature FROM readings WHERE day = DATE '{REPORT_DAY}' GROUP BY deviceId"
)
READINGS_PER_DEVICE_ON_DAY_SQL = _R + (
    f"SELECT deviceId, count(*) AS n_readings FROM readings WHERE day = DATE '{REPORT_DAY}' GROUP BY deviceId"
)
MAX_TEMPERATURE_PER_DEVICE_PER_DAY_SQL = _R + (
    "SELECT deviceId, day, max(temperature) AS max_temperature FROM readings GROUP BY deviceId, day"
)
READINGS_PER_DEVICE_PER_DAY_SQL = _R + "SELECT deviceId, day, count(*) AS n_readings FROM readings GROUP BY deviceId, day"
READINGS_PER_DAY_SQL = _R + (
    "SELECT day, count(*) AS n_readings, count(DISTINCT deviceId) AS n_devices FROM readings GROUP BY day"
)
READINGS_IN_TIME_RANGE_SQL = _R + (
    "SELECT id, deviceId, temperature, longitude, latitude, time, json, day FROM readings "
    "WHERE seconds >= epoch(TIMESTAMPTZ '2025-06-10 00:00:00+00') AND seconds < epoch(TIMESTAMPTZ '2025-06-12 12:00:00+00')"
)
READINGS_ON_DAY_SQL = _R + (
    f"SELECT id, deviceId, temperature, longitude, latitude, time, json, day FROM readings WHERE day = DATE '{REPORT_DAY}'"
)
LATEST_READING_PER_DEVICE_SQL = _R + """
SELECT deviceId, time, temperature, latitude, longitude, id FROM readings
QUALIFY row_number() OVER (PARTITION BY deviceId ORDER BY seconds DESC) = 1
"""
DEVICE_FIRST_LAST_SEEN_SQL = _R + """
SELECT deviceId, min(time) AS first_time, max(time) AS last_time, count(DISTINCT day) AS n_days
FROM readings GROUP BY deviceId
"""
TOP_DEVICES_BY_READINGS_SQL = _R + """
SELECT CAST(row_number() OVER (ORDER BY n_readings DESC, deviceId ASC) AS INTEGER) AS rank, deviceId, n_readings
FROM (SELECT deviceId, count(*) AS n_readings FROM readings GROUP BY deviceId)
ORDER BY n_readings DESC, deviceId ASC LIMIT 10
"""
DEVICES_SILENT_ON_DAY_SQL = _R + f"""
SELECT deviceId, max(time) FILTER (WHERE day < DATE '{REPORT_DAY}') AS last_time_before
FROM readings GROUP BY deviceId
HAVING count(*) FILTER (WHERE day = DATE '{REPORT_DAY}') = 0
"""
DEVICE_LOCATION_CHANGES_SQL = _R + """
SELECT deviceId, count(*) AS n_locations
FROM (SELECT DISTINCT deviceId, latitude, longitude FROM readings) GROUP BY deviceId HAVING count(*) >= 2
"""
COVERAGE_PER_DEVICE_SQL = _R + """
SELECT deviceId, min(time) AS first_time, max(time) AS last_time, count(*) AS n_readings,
       max(seconds) - min(seconds) + 1 - count(*) AS missing_seconds,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_seconds
FROM (SELECT *, seconds - lag(seconds) OVER (PARTITION BY deviceId ORDER BY seconds) - 1 AS gap FROM readings)
GROUP BY deviceId
"""
SUPERSEDED_READINGS_PER_DEVICE_SQL = _R + """
SELECT deviceId, CAST(sum(n) AS BIGINT) AS n_messages, count(*) AS n_readings,
       CAST(sum(n) AS BIGINT) - count(*) AS n_superseded,
       count(*) FILTER (WHERE n_temps > 1) AS n_conflicting_ids
FROM (SELECT deviceId, id, count(*) AS n, count(DISTINCT temperature) AS n_temps FROM accepted_keyed GROUP BY deviceId, id)
GROUP BY deviceId
"""
ARRIVAL_LAG_PER_DEVICE_SQL = _R + """
SELECT deviceId, count(*) AS n_messages, count(*) FILTER (WHERE lag > 60) AS n_late, max(lag) AS max_lag_seconds
FROM (SELECT deviceId, (epoch_us("timestamp") - seconds * 1000000) / 1000000.0 AS lag FROM accepted_keyed)
GROUP BY deviceId
"""
DAILY_TEMPERATURE_SUMMARY_PER_DEVICE_SQL = _R + """
SELECT deviceId, day, count(*) AS n_readings, min(temperature) AS min_temperature,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature
FROM readings GROUP BY deviceId, day
"""
LATE_ARRIVALS_PER_DAY_SQL = _R + """
SELECT day, count(*) AS n_messages, count(*) FILTER (WHERE lag > 60) AS n_late,
       count(*) FILTER (WHERE lag > 60) / count(*) AS late_share
FROM (SELECT day, (epoch_us("timestamp") - seconds * 1000000) / 1000000.0 AS lag FROM accepted_keyed)
GROUP BY day
"""
OFF_GLOBE_LOCATIONS_SQL = _R + """
SELECT deviceId, latitude, longitude, count(*) AS n_readings
FROM readings
WHERE TRY_CAST(latitude AS DOUBLE) IS NULL OR TRY_CAST(longitude AS DOUBLE) IS NULL
   OR abs(TRY_CAST(latitude AS DOUBLE)) > 90 OR abs(TRY_CAST(longitude AS DOUBLE)) > 180
GROUP BY deviceId, latitude, longitude
"""
LOOK_UP_READINGS_SQL = _R + """
SELECT DISTINCT r.id, r.deviceId, r.temperature, r.longitude, r.latitude, r.time, r.json, r.day
FROM readings r JOIN (SELECT arg_max(id, "offset") AS id FROM accepted_keyed GROUP BY "partition") k ON r.id = k.id
"""
DAILY_FIGURES_TO_REISSUE_SQL = _R + """,
in_time AS (
  SELECT * FROM accepted_keyed WHERE epoch_us("timestamp") < (date_diff('day', DATE '1970-01-01', day) + 1) * 86400000000
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT r.deviceId, r.day, max(i.temperature) AS reported_max, max(r.temperature) AS final_max,
       count(i.id) AS reported_readings, count(*) AS final_readings
FROM readings r LEFT JOIN in_time i ON i.id = r.id
GROUP BY r.deviceId, r.day
HAVING reported_max IS DISTINCT FROM final_max OR reported_readings != final_readings
"""
TEMPERATURE_EXCURSIONS_SQL = _R + """
SELECT deviceId, min(time) AS start_time, max(time) AS end_time, count(*) AS n_readings,
       max(temperature) AS peak_temperature, first(time ORDER BY temperature DESC, seconds) AS peak_time
FROM (SELECT *, count(*) FILTER (WHERE temperature <= 30) OVER (PARTITION BY deviceId ORDER BY seconds) AS run FROM readings)
WHERE temperature > 30
GROUP BY deviceId, run
"""
REGULAR_HOURLY_SERIES_SQL = _R + """,
hours AS (
  SELECT deviceId, unnest(range(CAST(ceil(min(seconds) / 3600) AS BIGINT), CAST(floor(max(seconds) / 3600) AS BIGINT) + 1)) * 3600 AS s
  FROM readings GROUP BY deviceId
),
around AS (
  SELECT h.deviceId, h.s, b.seconds AS s0, b.temperature AS t0, a.seconds AS s1, a.temperature AS t1
  FROM hours h
  ASOF JOIN readings b ON h.deviceId = b.deviceId AND h.s >= b.seconds
  ASOF JOIN readings a ON h.deviceId = a.deviceId AND h.s <= a.seconds
)
SELECT deviceId, to_timestamp(s) AS hour,
       CASE WHEN s0 = s1 THEN t0 ELSE t0 + (t1 - t0) * ((s - s0) / (s1 - s0)) END::DOUBLE AS temperature, s1 - s0 AS gap_seconds
FROM around
"""
NEAREST_DEVICES_SQL = _R + """,
located AS (
  SELECT deviceId, radians(TRY_CAST(latitude AS DOUBLE)) AS lat, radians(TRY_CAST(longitude AS DOUBLE)) AS lon
  FROM (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY deviceId ORDER BY seconds DESC) = 1)
  WHERE abs(TRY_CAST(latitude AS DOUBLE)) <= 90 AND abs(TRY_CAST(longitude AS DOUBLE)) <= 180
),
pairs AS (
  SELECT a.deviceId, b.deviceId AS neighbour,
         2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS distance_km
  FROM located a JOIN located b ON a.deviceId != b.deviceId
)
SELECT deviceId, CAST(row_number() OVER (PARTITION BY deviceId ORDER BY distance_km, neighbour) AS INTEGER) AS rank, neighbour, distance_km
FROM pairs QUALIFY rank <= 5
"""
