"""Jobs that bring logger backfills into the reading table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.operators import backfill as bf
from thermowire.operators.ingest import accepted_readings, resolve_stored
from thermowire.operators.migration import device_aliases
from thermowire.operators.rollups import max_per_device
from thermowire.plans import ingest_jobs, inputs
from thermowire.plans.ingest_jobs import ingest_to_new_table, readings
from thermowire.schema import TABLE_COLUMNS
from thermowire.sources.ingest_target import merge_backfill_into
from thermowire.sources.sinks import publish_messages, readings_to_messages, text_to_messages
from thermowire.sources.table import append_readings, read_mapped_table
from thermowire.sources.workspace import run_dir


def ingest_backfill_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill rows as a keyed reading table (highest ``reading_no`` wins an id); rejects written aside."""
    root = run_dir(spark, "ingest_backfill_readings")
    rows = inputs.backfill(spark, tables_dir)
    checked = bf.checked_backfill(rows)
    checked.where(F.col("reason").isNotNull()).select("reading_no", "reason").write.parquet(f"{root}/rejected")
    append_readings(resolve_stored(bf.backfill_stored_rows(rows)), f"{root}/table")
    return read_mapped_table(spark, f"{root}/table", resolve=False).select(*TABLE_COLUMNS)


def backfill_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill rows that cannot be stored, with the reason, as written to their quarantine."""
    root = run_dir(spark, "backfill_rejected_rows")
    bf.rejected_backfill(inputs.backfill(spark, tables_dir)).write.parquet(f"{root}/rejected")
    return spark.read.schema("reading_no BIGINT, reason STRING").parquet(f"{root}/rejected")


def backfill_vs_topic_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-seconds where the backfill and the topic-built table disagree on temperature."""
    return bf.backfill_conflicts(bf.ingest_backfill(inputs.backfill(spark, tables_dir)), readings(spark, tables_dir))


def backfill_device_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device ids of the backfill that are other spellings of a topic device at the same place."""
    return device_aliases(bf.ingest_backfill(inputs.backfill(spark, tables_dir)), readings(spark, tables_dir))


def upsert_backfill_into_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the backfill into the topic-built table: new ids insert, known ids are replaced.

    The merge appends the backfill rows as the latest write, leaving other
    rows and days untouched; merging twice reads the same.
    """
    target = ingest_to_new_table(spark, tables_dir, "upsert_backfill_into_table")
    merge_backfill_into(inputs.backfill(spark, tables_dir), target)
    return read_mapped_table(spark, target.table).select(*TABLE_COLUMNS)


def max_temperature_per_device_after_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest stored temperature per device once the backfill is merged into the topic table."""
    topic_rows = accepted_readings(inputs.messages(spark, tables_dir))
    merged = bf.merge_backfill(topic_rows, inputs.backfill(spark, tables_dir))
    return max_per_device(merged)


def publish_readings_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete backfill rows published as keyless envelope messages (offline topic files)."""
    path = run_dir(spark, "publish_readings_to_topic")
    publish_messages(readings_to_messages(inputs.backfill(spark, tables_dir)), path)
    return spark.read.parquet(path).select("key", "value", "topic")


def replay_table_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored raw messages republished unchanged as keyless topic messages."""
    path = run_dir(spark, "replay_table_to_topic")
    publish_messages(text_to_messages(readings(spark, tables_dir)), path)
    return spark.read.parquet(path).select("key", "value", "topic")




# DuckDB statements of what the jobs above return, over views named after the input tables.
_CHECKED_BACKFILL = """
checked_backfill AS (
  SELECT *, CASE WHEN deviceId IS NULL THEN 'deviceId'
                 WHEN latitude IS NULL THEN 'latitude'
                 WHEN longitude IS NULL THEN 'longitude'
                 WHEN temperature IS NULL THEN 'temperature'
                 WHEN time IS NULL THEN 'time'
                 WHEN time NOT BETWEEN -62135596800 AND 253402300799 THEN 'time' END AS reason,
         to_json({'data': {'deviceId': deviceId, 'location': {'latitude': latitude, 'longitude': longitude},
                           'temperature': temperature, 'time': time}}) AS envelope
  FROM backfill_readings
),
backfill_keyed AS (
  SELECT upper(md5(deviceId || '_' || time_text)) AS id, deviceId, temperature, longitude, latitude,
         time_text AS time, CAST(envelope AS VARCHAR) AS json, CAST(left(time_text, 10) AS DATE) AS day,
         time AS seconds, reading_no
  FROM (SELECT *, strftime(make_timestamp(time * 1000000), '%Y-%m-%dT%H:%M:%S') || 'Z' AS time_text
        FROM checked_backfill WHERE reason IS NULL)
),
backfill_table AS (
  SELECT * FROM backfill_keyed QUALIFY row_number() OVER (PARTITION BY id ORDER BY reading_no DESC) = 1
)"""
_BACKFILL = "WITH " + _CHECKED_BACKFILL.lstrip() + "\n"
TOPIC_AND_BACKFILL_SQL = ingest_jobs.READINGS_SQL + "," + _CHECKED_BACKFILL + """,
merged AS (
  SELECT id, deviceId, temperature, longitude, latitude, time, json, day FROM backfill_table
  UNION ALL
  SELECT id, deviceId, temperature, longitude, latitude, time, json, day FROM readings
  WHERE id NOT IN (SELECT id FROM backfill_table)
)
"""
BACKFILL_REJECTED_ROWS_SQL = _BACKFILL + "SELECT reading_no, reason FROM checked_backfill WHERE reason IS NOT NULL"
INGEST_BACKFILL_READINGS_SQL = _BACKFILL + (
    "SELECT id, deviceId, temperature, longitude, latitude, time, json, day FROM backfill_table"
)
BACKFILL_VS_TOPIC_CONFLICTS_SQL = TOPIC_AND_BACKFILL_SQL + """
SELECT r.id, r.deviceId, r.time, r.temperature AS topic_temperature, b.temperature AS backfill_temperature
FROM readings r JOIN backfill_table b ON r.id = b.id WHERE r.temperature <> b.temperature
"""
BACKFILL_DEVICE_ALIASES_SQL = TOPIC_AND_BACKFILL_SQL + """,
places AS (SELECT DISTINCT deviceId, latitude, longitude FROM readings)
SELECT b.deviceId AS backfill_device_id, p.deviceId AS topic_device_id, count(*) AS n_readings
FROM backfill_table b JOIN places p ON b.latitude = p.latitude AND b.longitude = p.longitude
  AND lower(trim(b.deviceId, chr(32) || chr(9) || chr(10) || chr(13))) = lower(trim(p.deviceId, chr(32) || chr(9) || chr(10) || chr(13)))
WHERE b.deviceId <> p.deviceId GROUP BY ALL
"""
UPSERT_BACKFILL_INTO_TABLE_SQL = TOPIC_AND_BACKFILL_SQL + (
    "SELECT id, deviceId, temperature, longitude, latitude, time, json, day FROM merged"
)
MAX_TEMPERATURE_PER_DEVICE_AFTER_BACKFILL_SQL = TOPIC_AND_BACKFILL_SQL + (
    "SELECT deviceId, max(temperature) AS max_temperature FROM merged GROUP BY deviceId"
)
PUBLISH_READINGS_TO_TOPIC_SQL = _BACKFILL + """
SELECT CAST(NULL AS BLOB) AS key, encode(CAST(envelope AS VARCHAR)) AS value, 'temperatures' AS topic
FROM checked_backfill
WHERE deviceId IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND temperature IS NOT NULL
  AND time IS NOT NULL
"""
REPLAY_TABLE_TO_TOPIC_SQL = ingest_jobs.READINGS_SQL + (
    "SELECT CAST(NULL AS BLOB) AS key, encode(json) AS value, 'temperatures' AS topic FROM readings"
)
