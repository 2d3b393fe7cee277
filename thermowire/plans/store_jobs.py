"""Jobs between the reading table and a wide-column store's cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from thermowire.operators import cells as cell_ops
from thermowire.operators.families import rename_columns, split_families
from thermowire.operators.ingest import accepted_readings, resolve_stored
from thermowire.operators.migration import checked_store_rows, store_readings
from thermowire.plans import ingest_jobs, inputs
from thermowire.plans.ingest_jobs import readings
from thermowire.schema import PARSED_FAMILY, RAW_FAMILY, TABLE_COLUMNS
from thermowire.sources.sinks import JsonLinesStore, reading_to_put, write_sorted_ranges, write_with_mapper
from thermowire.sources.table import append_readings, read_mapped_table
from thermowire.sources.workspace import run_dir

_STORE_COLUMNS = ["id", "deviceId", "temperature", "longitude", "latitude", "time", "json"]


def export_table_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading table as six cells per reading in families ``t`` and ``r``."""
    return cell_ops.to_cells(readings(spark, tables_dir).select(*_STORE_COLUMNS))


def bulk_load_store_files(spark: SparkSession, tables_dir: str, ranges: int = 16) -> DataFrame:
    """The cells of the reading table in sorted files, one for each range of row keys, for the store to take over whole."""
    path = run_dir(spark, "bulk_load_store_files")
    write_sorted_ranges(readings(spark, tables_dir).select(*_STORE_COLUMNS), path, ranges, cell_ops.to_cells)
    return spark.read.parquet(path).select("range_no", "id", "family", "qualifier", "value")


def import_store_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reading rows rebuilt from a cell export, as the store's SQL mapping shows them."""
    return cell_ops.from_cells(inputs.store_cells(spark, tables_dir))


def read_store_with_mapping(spark: SparkSession, tables_dir: str, mapping: str = ":key,t:de,t:te#b,t:ts,t:fw",
                            columns: str = "id string, deviceId string, temperature int, time string, firmware string",
                            view: str = "store_readings") -> DataFrame:
    """A cell export as the SQL view ``view``, through a caller's own column mapping."""
    cell_ops.map_cells(inputs.store_cells(spark, tables_dir), mapping, columns).createOrReplaceTempView(view)
    return spark.table(view)


def store_cells_key_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows whose key is not the digest of their own device and time text."""
    return cell_ops.key_mismatches(cell_ops.from_cells(inputs.store_cells(spark, tables_dir)))


def incomplete_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows with a missing cell, a malformed temperature cell or unknown cells."""
    return cell_ops.incomplete_rows(inputs.store_cells(spark, tables_dir))


def rekey_store_cells_to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows moved to UTC time text and recomputed keys, merged where they meet."""
    rows = cell_ops.from_cells(inputs.store_cells(spark, tables_dir), with_versions=True)
    return cell_ops.rekey_to_utc(rows)


def store_vs_topic_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on one side only, or with different temperatures, between the store export and the topic table."""
    store = cell_ops.from_cells(inputs.store_cells(spark, tables_dir))
    return cell_ops.store_vs_table(store, readings(spark, tables_dir))


def migrate_store_into_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reading table with the readings of the topic and of a store export, the newest write of each id.

    Store rows without a usable raw message are written aside with the reason.
    """
    root = run_dir(spark, "migrate_store_into_table")
    checked = checked_store_rows(inputs.store_cells(spark, tables_dir))
    checked.where("reason IS NOT NULL").select("row_key", "reason").write.parquet(f"{root}/unusable")
    both = accepted_readings(inputs.messages(spark, tables_dir)).unionByName(store_readings(checked))
    append_readings(resolve_stored(both), f"{root}/table")
    return read_mapped_table(spark, f"{root}/table", resolve=False).select(*TABLE_COLUMNS)


def split_column_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed family under short names; the raw family is written beside it as its own table."""
    root = run_dir(spark, "split_column_families")
    resolved = readings(spark, tables_dir).select(*_STORE_COLUMNS)
    resolved.write.parquet(f"{root}/readings")
    families = split_families(rename_columns(spark.read.schema(resolved.schema).parquet(f"{root}/readings")), "id")
    families[RAW_FAMILY].write.parquet(f"{root}/r")
    return families[PARSED_FAMILY].select("id", "de", "te", "lo", "la", "ts")


PUT_SCHEMA = T.StructType(
    [
        T.StructField("row", T.StringType()),
        T.StructField(
            "cells",
            T.StructType(
                [
                    T.StructField("t:de", T.StringType()),
                    T.StructField("t:te", T.IntegerType()),
                    T.StructField("t:lo", T.StringType()),
                    T.StructField("t:la", T.StringType()),
                    T.StructField("t:ts", T.StringType()),
                    T.StructField("r:json", T.StringType()),
                ]
            ),
        ),
    ]
)


def store_record_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write resolved readings to a keyed store through a row-to-record function, and read the store back.

    The store here is :class:`JsonLinesStore` under the shared folder; any
    client with ``put`` and ``close`` can take its place.
    """
    root = run_dir(spark, "store_record_sink")
    table = readings(spark, tables_dir).select(*_STORE_COLUMNS)
    write_with_mapper(table, JsonLinesStore.connector(root), reading_to_put)
    puts = spark.read.schema(PUT_SCHEMA).json(root)
    return puts.selectExpr(
        "row AS id",
        "cells.`t:de` AS de",
        "cells.`t:te` AS te",
        "cells.`t:lo` AS lo",
        "cells.`t:la` AS la",
        "cells.`t:ts` AS ts",
        "cells.`r:json` AS json",
    )


# DuckDB statements of what the jobs above return, over views named after the input tables.
_R = ingest_jobs.READINGS_SQL


def _be_int_sql(blob: str) -> str:
    unsigned = f"CAST(('0x' || hex({blob})) AS BIGINT)"
    return (
        f"CASE WHEN octet_length({blob}) = 4 THEN CAST(CASE WHEN {unsigned} >= 2147483648 "
        f"THEN {unsigned} - 4294967296 ELSE {unsigned} END AS INTEGER) END"
    )


STORE_ROWS_SQL = f"""WITH store_winners AS (
  SELECT row_key,
         arg_max(value, version) FILTER (WHERE family = 't' AND qualifier = 'de') AS de,
         arg_max(value, version) FILTER (WHERE family = 't' AND qualifier = 'te') AS te,
         arg_max(value, version) FILTER (WHERE family = 't' AND qualifier = 'lo') AS lo,
         arg_max(value, version) FILTER (WHERE family = 't' AND qualifier = 'la') AS la,
         arg_max(value, version) FILTER (WHERE family = 't' AND qualifier = 'ts') AS ts,
         arg_max(value, version) FILTER (WHERE family = 'r' AND qualifier = 'json') AS js,
         max(version) FILTER (WHERE (family = 't' AND qualifier IN ('de', 'te', 'lo', 'la', 'ts'))
                                 OR (family = 'r' AND qualifier = 'json')) AS version
  FROM store_cells GROUP BY row_key
),
store_rows AS (
  SELECT row_key AS id, decode(de) AS deviceId, {_be_int_sql('te')} AS temperature, decode(lo) AS longitude,
         decode(la) AS latitude, decode(ts) AS time, decode(js) AS json, version
  FROM store_winners
)
"""
IMPORT_STORE_CELLS_SQL = STORE_ROWS_SQL + "SELECT id, deviceId, temperature, longitude, latitude, time, json FROM store_rows"
READ_STORE_WITH_MAPPING_SQL = f"""
SELECT row_key AS id, decode(de) AS deviceId, {_be_int_sql('te')} AS temperature, decode(ts) AS time, decode(fw) AS firmware
FROM (SELECT row_key, arg_max(value, version) FILTER (WHERE family = 't' AND qualifier = 'de') AS de,
             arg_max(value, version) FILTER (WHERE family = 't' AND qualifier = 'te') AS te,
             arg_max(value, version) FILTER (WHERE family = 't' AND qualifier = 'ts') AS ts,
             arg_max(value, version) FILTER (WHERE family = 't' AND qualifier = 'fw') AS fw
      FROM store_cells GROUP BY row_key)
"""
STORE_CELLS_KEY_MISMATCHES_SQL = STORE_ROWS_SQL + """
SELECT id, expected_id FROM (SELECT id, upper(md5(deviceId || '_' || time)) AS expected_id FROM store_rows)
WHERE expected_id IS NULL OR id <> expected_id
"""
INCOMPLETE_STORE_ROWS_SQL = """
WITH named AS (SELECT row_key, family || ':' || qualifier AS name, value, version FROM store_cells),
per_row AS (
  SELECT row_key,
         list_sort(list_filter(['r:json', 't:de', 't:la', 't:lo', 't:te', 't:ts'],
                               lambda x: NOT list_contains(list(name), x))) AS missing,
         coalesce(arg_max(octet_length(value), version) FILTER (WHERE name = 't:te') <> 4, false) AS bad_te,
         coalesce(list_sort(list(DISTINCT name) FILTER (
             WHERE name NOT IN ('r:json', 't:de', 't:la', 't:lo', 't:te', 't:ts'))), []) AS extra
  FROM named GROUP BY row_key
)
SELECT row_key, missing, bad_te, extra FROM per_row WHERE len(missing) > 0 OR bad_te OR len(extra) > 0
"""
REKEY_STORE_CELLS_TO_UTC_SQL = STORE_ROWS_SQL + """,
parsed AS (
  SELECT *, regexp_extract(time, '^(\\d{4}-\\d{2}-\\d{2})T(\\d{2}:\\d{2}:\\d{2})(Z|([+-])(\\d{2}):(\\d{2}))$',
                           ['d', 't', 'z', 's', 'h', 'm']) AS p
  FROM store_rows WHERE deviceId IS NOT NULL AND time IS NOT NULL
),
instants AS (
  SELECT *, CAST(epoch(try_strptime(p.d || ' ' || p.t, '%Y-%m-%d %H:%M:%S')) AS BIGINT)
              - CASE WHEN p.z = 'Z' THEN 0
                     ELSE (CASE WHEN p.s = '-' THEN -1 ELSE 1 END) * (CAST(p.h AS INTEGER) * 3600 + CAST(p.m AS INTEGER) * 60)
                END AS seconds
  FROM parsed WHERE p.d <> ''
),
utc AS (
  SELECT *, strftime(make_timestamp(seconds * 1000000), '%Y-%m-%dT%H:%M:%S') || 'Z' AS utc_time
  FROM instants WHERE seconds IS NOT NULL AND seconds BETWEEN -62135596800 AND 253402300799
)
SELECT upper(md5(deviceId || '_' || utc_time)) AS id, deviceId, temperature, longitude, latitude, utc_time AS time, json
FROM utc
QUALIFY row_number() OVER (PARTITION BY upper(md5(deviceId || '_' || utc_time)) ORDER BY version DESC, id DESC) = 1
"""
STORE_VS_TOPIC_DIFFERENCES_SQL = _R + "," + STORE_ROWS_SQL.removeprefix("WITH ") + """
SELECT coalesce(s.id, r.id) AS id,
       CASE WHEN r.id IS NULL THEN 'store_only' WHEN s.id IS NULL THEN 'topic_only' ELSE 'different' END AS side,
       s.temperature AS store_temperature, r.temperature AS topic_temperature
FROM store_rows s FULL OUTER JOIN readings r ON s.id = r.id
WHERE s.id IS NULL OR r.id IS NULL OR s.temperature IS DISTINCT FROM r.temperature
"""
EXPORT_TABLE_TO_CELLS_SQL = _R + """
SELECT id, 't' AS family, 'de' AS qualifier, encode(deviceId) AS value FROM readings
UNION ALL SELECT id, 't', 'te', from_hex(right(lpad(hex(CAST(temperature AS BIGINT)), 16, '0'), 8)) FROM readings
UNION ALL SELECT id, 't', 'lo', encode(longitude) FROM readings
UNION ALL SELECT id, 't', 'la', encode(latitude) FROM readings
UNION ALL SELECT id, 't', 'ts', encode(time) FROM readings
UNION ALL SELECT id, 'r', 'json', encode(json) FROM readings
"""
SPLIT_COLUMN_FAMILIES_SQL = _R + (
    "SELECT id, deviceId AS de, temperature AS te, longitude AS lo, latitude AS la, time AS ts FROM readings"
)
STORE_RECORD_SINK_SQL = _R + (
    "SELECT id, deviceId AS de, temperature AS te, longitude AS lo, latitude AS la, time AS ts, json FROM readings"
)

# The store's newest raw messages stand before the topic's records, in the order of their keys.
MIGRATE_STORE_INTO_TABLE_SQL = """WITH raw_cells AS (
  SELECT row_key, value, version FROM store_cells WHERE family = 'r' AND qualifier = 'json'
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY version DESC) = 1
),
both_sources AS (
  SELECT value, topic, "partition", "offset", epoch_us("timestamp") AS "timestamp" FROM messages
  UNION ALL
  SELECT value, 'store', -1, row_number() OVER (ORDER BY row_key), version * 1000 FROM raw_cells
),
""" + ingest_jobs.INGEST_TOPIC_BATCH_SQL.removeprefix("WITH ").replace("FROM messages", "FROM both_sources")
