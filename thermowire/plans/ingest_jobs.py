"""Jobs that turn topic records into the keyed reading table."""

from __future__ import annotations

import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermowire.operators.audit import partition_offset_summary as offset_summary
from thermowire.operators.audit import trace_records
from thermowire.operators.decode import parse_messages
from thermowire.operators.ingest import accepted_readings, changes_since, ingest_messages, rejected_messages
from thermowire.operators.message_json import schema_drift
from thermowire.plans import inputs
from thermowire.schema import TABLE_COLUMNS
from thermowire.sources.ingest_target import IngestTarget, merge_repaired, read_quarantine, read_repaired, write_ingest
from thermowire.sources.table import read_mapped_table, register_view
from thermowire.sources.topic import read_topic_since
from thermowire.sources.workspace import run_dir

# Default zone of a table written by a job whose session zone is not UTC.
DEFAULT_OTHER_ZONE = "Europe/Riga"


def ingest_to_new_table(spark: SparkSession, tables_dir: str, job: str, zone: str = "UTC") -> IngestTarget:
    """Ingest all topic records of ``tables_dir`` into a new table under the shared folder."""
    target = IngestTarget(run_dir(spark, job), zone)
    target.check_zone(spark)
    write_ingest(inputs.messages(spark, tables_dir), target)
    return target


def ingest_topic_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the keyed reading table from topic records and read it back, one row per id.

    Writes the day-partitioned table and the quarantine of rejected records
    in one pass; of the records for one id only the last is written.
    """
    target = ingest_to_new_table(spark, tables_dir, "ingest_topic_batch")
    return read_mapped_table(spark, target.table, resolve=False).select(*TABLE_COLUMNS)


def parse_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded and flattened, bad ones included; no validation or keying."""
    parsed = parse_messages(inputs.messages(spark, tables_dir))
    return parsed.select(
        "partition", "offset", "timestamp", "json", "deviceId", "latitude", "longitude", "temperature", "time"
    )


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected topic records with their reason, written to a quarantine of their own."""
    target = IngestTarget(run_dir(spark, "quarantine_bad_messages"))
    rejected_messages(inputs.messages(spark, tables_dir)).write.parquet(target.quarantine)
    return read_quarantine(spark, target).select("partition", "offset", "json", "reason")


def rejection_counts_per_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many topic records were rejected for each reason."""
    rejected = rejected_messages(inputs.messages(spark, tables_dir))
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n_messages"))


STRICT_SCHEMA = T.StructType(
    [
        T.StructField("stopped", T.BooleanType()),
        T.StructField("field", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def strict_ingest_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest in strict mode: the first incomplete or malformed record stops the job.

    Returns one row: whether the job stopped, the field it named, the error
    text, and the rows written (zero when stopped: the write job aborts as a
    whole, leaving no partial table).  Which bad record stops a distributed
    job first is not fixed.
    """
    from thermowire.sources.table import read_stored

    target = IngestTarget(run_dir(spark, "strict_ingest_validation"))
    try:
        write_ingest(inputs.messages(spark, tables_dir), target, on_error="fail")
    except PySparkException as err:
        found = re.search(r"[^\n]*incomplete or malformed reading: field (\w+) is missing or invalid[^\n]*", str(err))
        if not found:
            raise
        return spark.createDataFrame([(True, found[1], found[0].strip(), 0)], STRICT_SCHEMA)
    written = read_stored(spark, target.table).count()
    return spark.createDataFrame([(False, None, None, written)], STRICT_SCHEMA)


def temperatures_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the ingested table as the SQL view ``temperatures`` and return it."""
    target = ingest_to_new_table(spark, tables_dir, "temperatures_view")
    register_view(spark, target.table, "temperatures")
    return spark.sql(
        "SELECT id, deviceId, temperature, longitude, latitude, time, json, day FROM temperatures"
    )


def ingest_in_zone(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_OTHER_ZONE) -> DataFrame:
    """The keyed table with times written in ``zone`` (ids and days follow that text)."""
    target = ingest_to_new_table(spark, tables_dir, "ingest_in_zone", zone)
    return read_mapped_table(spark, target.table).select(*TABLE_COLUMNS)


def ingest_since_offsets(spark: SparkSession, tables_dir: str, start: int | dict[int, int] = 1000) -> DataFrame:
    """The keyed table built only from records at or after the given offsets."""
    records = read_topic_since(spark, inputs.messages_path(tables_dir), start)
    return ingest_messages(records).select(*TABLE_COLUMNS)


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset range and offsets missing in it."""
    return offset_summary(inputs.messages(spark, tables_dir))


def trace_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every topic record: stored, repeated, replaced and by which record, or rejected."""
    return trace_records(inputs.messages(spark, tables_dir)).drop("topic")


def reading_changes_since(spark: SparkSession, tables_dir: str, since: str = "2025-06-21T00:00:00Z") -> DataFrame:
    """Rows that a copy of the reading table, last synced at ``since``, must insert or update."""
    return changes_since(accepted_readings(inputs.messages(spark, tables_dir)), since)


def message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields that messages carry, with their types, and whether ingest reads them."""
    return schema_drift(inputs.messages(spark, tables_dir))


def repair_rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings recovered from quarantined records and merged into the table."""
    target = ingest_to_new_table(spark, tables_dir, "repair_rejected_messages")
    merge_repaired(spark, target)
    return read_repaired(spark, target).select(
        "partition", "offset", "id", "deviceId", "temperature", "longitude", "latitude", "time")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolved reading table built from the topic records of ``tables_dir`` (lazy)."""
    return ingest_messages(inputs.messages(spark, tables_dir))




# DuckDB statements of what the jobs above return, over views named after the
# input tables.  They restate the rules independently of Spark: the first
# JSON document of a payload counts, string fields take a JSON number as
# Java writes a double, ints and longs must be integral and in range.


def _java_double_sql(x: str) -> str:
    """SQL text of a double as Java's ``Double.toString`` writes it."""
    plain = f"CAST({x} AS VARCHAR)"
    exp = f"floor(log10(abs({x})))"
    mant = f"CAST(round({x} / pow(10, {exp}), 15) AS VARCHAR)"
    return (
        f"CASE WHEN {x} = 0 THEN '0.0' "
        f"WHEN abs({x}) >= 1e-3 AND abs({x}) < 1e7 THEN "
        f"CASE WHEN contains({plain}, '.') THEN {plain} ELSE {plain} || '.0' END "
        f"ELSE (CASE WHEN contains({mant}, '.') THEN {mant} ELSE {mant} || '.0' END) "
        f"|| 'E' || CAST(CAST({exp} AS BIGINT) AS VARCHAR) END"
    )


def _text_leaf_sql(obj: str, path: str) -> str:
    number = f"CAST(json_extract({obj}, '{path}') AS DOUBLE)"
    return (
        f"CASE json_type({obj}, '{path}') WHEN 'VARCHAR' THEN json_extract_string({obj}, '{path}') "
        f"WHEN 'NULL' THEN NULL WHEN 'DOUBLE' THEN {_java_double_sql(number)} "
        f"ELSE CAST(json_extract({obj}, '{path}') AS VARCHAR) END"
    )


def _integral_leaf_sql(obj: str, path: str, lo: int, hi: int, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type({obj}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string({obj}, '{path}') AS HUGEINT) BETWEEN {lo} AND {hi} "
        f"THEN CAST(json_extract_string({obj}, '{path}') AS {sql_type}) END"
    )


def _checked_messages_sql(where: str = "TRUE") -> str:
    """CTEs ending in ``checked``: every record with its leaves and rejection reason."""
    return f"""
checked_decoded AS (
  SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS txt
  FROM messages WHERE {where}
),
checked_documents AS (
  SELECT *, CASE WHEN txt IS NULL THEN NULL
                 WHEN json_valid(txt) THEN txt
                 ELSE nullif(regexp_extract(txt, '^(\\s*\\{{.*?\\}})\\s*\\{{', 1, 's'), '') END AS doc
  FROM checked_decoded
),
checked_fields AS (
  SELECT *, CASE WHEN doc IS NOT NULL AND json_valid(doc) THEN json_extract(doc, '$.data') END AS d
  FROM checked_documents
),
checked_typed AS (
  SELECT *, coalesce(json_type(d) = 'OBJECT', false) AS has_data,
         CASE WHEN json_type(d, '$.location') = 'OBJECT' THEN json_extract(d, '$.location') END AS loc
  FROM checked_fields
),
checked_leaves AS (
  SELECT topic, "partition", "offset", "timestamp", txt, has_data,
         {_text_leaf_sql('d', '$.deviceId')} AS deviceId,
         {_text_leaf_sql('loc', '$.latitude')} AS latitude,
         {_text_leaf_sql('loc', '$.longitude')} AS longitude,
         {_integral_leaf_sql('d', '$.temperature', -2147483648, 2147483647, 'INTEGER')} AS temperature,
         {_integral_leaf_sql('d', '$.time', -9223372036854775808, 9223372036854775807, 'BIGINT')} AS seconds
  FROM checked_typed
),
checked AS (
  SELECT *, CASE WHEN NOT has_data THEN 'data'
                 WHEN deviceId IS NULL THEN 'deviceId'
                 WHEN latitude IS NULL THEN 'latitude'
                 WHEN longitude IS NULL THEN 'longitude'
                 WHEN temperature IS NULL THEN 'temperature'
                 WHEN seconds IS NULL THEN 'time'
                 WHEN seconds NOT BETWEEN -62135596800 AND 253402300799 THEN 'time' END AS reason
  FROM checked_leaves
)"""


def _time_text_sql(zone: str) -> str:
    if zone == "UTC":
        return "strftime(make_timestamp(seconds * 1000000), '%Y-%m-%dT%H:%M:%S') || 'Z'"
    local = f"timezone('{zone}', to_timestamp(seconds))"
    offset = f"(epoch({local}) - seconds)"
    minutes = f"CAST(abs({offset}) // 60 AS BIGINT)"
    suffix = (
        f"CASE WHEN abs({offset}) < 60 THEN 'Z' ELSE "
        f"(CASE WHEN {offset} < 0 THEN '-' ELSE '+' END) || lpad(CAST({minutes} // 60 AS VARCHAR), 2, '0') "
        f"|| ':' || lpad(CAST({minutes} % 60 AS VARCHAR), 2, '0') END"
    )
    return f"strftime({local}, '%Y-%m-%dT%H:%M:%S') || {suffix}"


def readings_sql(where: str = "TRUE", zone: str = "UTC") -> str:
    """``WITH`` clause ending in ``accepted_keyed`` (every accepted record) and ``readings`` (one row per id)."""
    return f"""WITH {_checked_messages_sql(where)},
accepted_keyed AS (
  SELECT upper(md5(deviceId || '_' || time_text)) AS id, deviceId, temperature, longitude, latitude,
         time_text AS time, txt AS json, CAST(left(time_text, 10) AS DATE) AS day, seconds,
         "timestamp", "partition", "offset"
  FROM (SELECT *, {_time_text_sql(zone)} AS time_text FROM checked WHERE reason IS NULL)
),
readings AS (
  SELECT * FROM accepted_keyed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
"""


TABLE_SELECT_SQL = "SELECT id, deviceId, temperature, longitude, latitude, time, json, day FROM readings"
READINGS_SQL = readings_sql()
INGEST_TOPIC_BATCH_SQL = READINGS_SQL + TABLE_SELECT_SQL
INGEST_IN_ZONE_SQL = readings_sql(zone=DEFAULT_OTHER_ZONE) + TABLE_SELECT_SQL
INGEST_SINCE_OFFSETS_SQL = readings_sql(where='"offset" >= 1000') + TABLE_SELECT_SQL
READING_CHANGES_SINCE_SQL = READINGS_SQL + """,
synced AS (
  SELECT * FROM accepted_keyed WHERE epoch_us("timestamp") < 1750464000000000
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT CASE WHEN s.id IS NULL THEN 'insert' ELSE 'update' END AS change,
       r.id, r.deviceId, r.temperature, r.longitude, r.latitude, r.time, r.json, r.day
FROM readings r LEFT JOIN synced s ON r.id = s.id
WHERE s.id IS NULL OR (r.deviceId, r.temperature, r.longitude, r.latitude, r.time, r.json, r.day)
      IS DISTINCT FROM (s.deviceId, s.temperature, s.longitude, s.latitude, s.time, s.json, s.day)
"""
TRACE_TOPIC_RECORDS_SQL = READINGS_SQL + """
SELECT m."partition", m."offset",
       CASE WHEN a.id IS NULL THEN 'rejected'
            WHEN (r."partition", r."offset") = (m."partition", m."offset") THEN 'stored'
            WHEN m.value = w.value THEN 'repeated' ELSE 'replaced' END AS fate,
       a.id, r."partition" AS stored_partition, r."offset" AS stored_offset
FROM messages m
LEFT JOIN accepted_keyed a ON (a."partition", a."offset") = (m."partition", m."offset")
LEFT JOIN readings r ON r.id = a.id
LEFT JOIN messages w ON (w."partition", w."offset") = (r."partition", r."offset")
"""
REJECTION_COUNTS_PER_REASON_SQL = (
    f"WITH {_checked_messages_sql()}\n"
    "SELECT reason, count(*) AS n_messages FROM checked WHERE reason IS NOT NULL GROUP BY reason"
)
PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets
FROM messages GROUP BY topic, "partition"
"""
