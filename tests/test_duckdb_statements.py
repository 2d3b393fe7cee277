"""Each job against its DuckDB statement, over whole test tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from thermowire.plans import backfill_jobs as B
from thermowire.plans import delivery_jobs as D
from thermowire.plans import ingest_jobs as I
from thermowire.plans import reading_jobs as R
from thermowire.plans import store_jobs as S
from thermowire.plans import stream_jobs as T

CASES = {
    "ingest_topic_batch": (I.ingest_topic_batch, I.INGEST_TOPIC_BATCH_SQL),
    "ingest_in_zone": (I.ingest_in_zone, I.INGEST_IN_ZONE_SQL),
    "ingest_since_offsets": (I.ingest_since_offsets, I.INGEST_SINCE_OFFSETS_SQL),
    "rejection_counts_per_reason": (I.rejection_counts_per_reason, I.REJECTION_COUNTS_PER_REASON_SQL),
    "partition_offset_summary": (I.partition_offset_summary, I.PARTITION_OFFSET_SUMMARY_SQL),
    "max_temperature_per_device": (R.max_temperature_per_device, R.MAX_TEMPERATURE_PER_DEVICE_SQL),
    "readings_per_device": (R.readings_per_device, R.READINGS_PER_DEVICE_SQL),
    "max_temperature_per_device_on_day": (R.max_temperature_per_device_on_day, R.MAX_TEMPERATURE_PER_DEVICE_ON_DAY_SQL),
    "readings_per_device_on_day": (R.readings_per_device_on_day, R.READINGS_PER_DEVICE_ON_DAY_SQL),
    "max_temperature_per_device_per_day": (R.max_temperature_per_device_per_day, R.MAX_TEMPERATURE_PER_DEVICE_PER_DAY_SQL),
    "readings_per_device_per_day": (R.readings_per_device_per_day, R.READINGS_PER_DEVICE_PER_DAY_SQL),
    "readings_per_day": (R.readings_per_day, R.READINGS_PER_DAY_SQL),
    "readings_in_time_range": (R.readings_in_time_range, R.READINGS_IN_TIME_RANGE_SQL),
    "readings_on_day": (R.readings_on_day, R.READINGS_ON_DAY_SQL),
    "latest_reading_per_device": (R.latest_reading_per_device, R.LATEST_READING_PER_DEVICE_SQL),
    "device_first_last_seen": (R.device_first_last_seen, R.DEVICE_FIRST_LAST_SEEN_SQL),
    "top_devices_by_readings": (R.top_devices_by_readings, R.TOP_DEVICES_BY_READINGS_SQL),
    "devices_silent_on_day": (R.devices_silent_on_day, R.DEVICES_SILENT_ON_DAY_SQL),
    "device_location_changes": (R.device_location_changes, R.DEVICE_LOCATION_CHANGES_SQL),
    "coverage_per_device": (R.coverage_per_device, R.COVERAGE_PER_DEVICE_SQL),
    "superseded_readings_per_device": (R.superseded_readings_per_device, R.SUPERSEDED_READINGS_PER_DEVICE_SQL),
    "arrival_lag_per_device": (R.arrival_lag_per_device, R.ARRIVAL_LAG_PER_DEVICE_SQL),
    "daily_temperature_summary_per_device": (R.daily_temperature_summary_per_device,
                                             R.DAILY_TEMPERATURE_SUMMARY_PER_DEVICE_SQL),
    "late_arrivals_per_day": (R.late_arrivals_per_day, R.LATE_ARRIVALS_PER_DAY_SQL),
    "off_globe_locations": (R.off_globe_locations, R.OFF_GLOBE_LOCATIONS_SQL),
    "import_store_cells": (S.import_store_cells, S.IMPORT_STORE_CELLS_SQL),
    "store_cells_key_mismatches": (S.store_cells_key_mismatches, S.STORE_CELLS_KEY_MISMATCHES_SQL),
    "incomplete_store_rows": (S.incomplete_store_rows, S.INCOMPLETE_STORE_ROWS_SQL),
    "rekey_store_cells_to_utc": (S.rekey_store_cells_to_utc, S.REKEY_STORE_CELLS_TO_UTC_SQL),
    "store_vs_topic_differences": (S.store_vs_topic_differences, S.STORE_VS_TOPIC_DIFFERENCES_SQL),
    "export_table_to_cells": (S.export_table_to_cells, S.EXPORT_TABLE_TO_CELLS_SQL),
    "split_column_families": (S.split_column_families, S.SPLIT_COLUMN_FAMILIES_SQL),
    "read_store_with_mapping": (S.read_store_with_mapping, S.READ_STORE_WITH_MAPPING_SQL),
    "store_record_stream": (T.store_record_stream, S.EXPORT_TABLE_TO_CELLS_SQL),
    "ingest_backfill_stream": (T.ingest_backfill_stream, B.UPSERT_BACKFILL_INTO_TABLE_SQL),
    "reading_changes_since": (I.reading_changes_since, I.READING_CHANGES_SINCE_SQL),
    "trace_topic_records": (I.trace_topic_records, I.TRACE_TOPIC_RECORDS_SQL),
    "daily_figures_to_reissue": (R.daily_figures_to_reissue, R.DAILY_FIGURES_TO_REISSUE_SQL),
    "temperature_excursions": (R.temperature_excursions, R.TEMPERATURE_EXCURSIONS_SQL),
    "regular_hourly_series": (R.regular_hourly_series, R.REGULAR_HOURLY_SERIES_SQL),
    "nearest_devices": (R.nearest_devices, R.NEAREST_DEVICES_SQL),
    "migrate_store_into_table": (S.migrate_store_into_table, S.MIGRATE_STORE_INTO_TABLE_SQL),
    "backfill_device_aliases": (B.backfill_device_aliases, B.BACKFILL_DEVICE_ALIASES_SQL),
    "look_up_readings": (R.look_up_readings, R.LOOK_UP_READINGS_SQL),
    "silent_device_alerts": (T.silent_device_alerts, T.SILENT_DEVICE_ALERTS_SQL),
    "lost_readings": (D.lost_readings, D.LOST_READINGS_SQL),
    "store_record_sink": (S.store_record_sink, S.STORE_RECORD_SINK_SQL),
    "backfill_rejected_rows": (B.backfill_rejected_rows, B.BACKFILL_REJECTED_ROWS_SQL),
    "ingest_backfill_readings": (B.ingest_backfill_readings, B.INGEST_BACKFILL_READINGS_SQL),
    "backfill_vs_topic_conflicts": (B.backfill_vs_topic_conflicts, B.BACKFILL_VS_TOPIC_CONFLICTS_SQL),
    "upsert_backfill_into_table": (B.upsert_backfill_into_table, B.UPSERT_BACKFILL_INTO_TABLE_SQL),
    "max_temperature_per_device_after_backfill": (B.max_temperature_per_device_after_backfill,
                                                  B.MAX_TEMPERATURE_PER_DEVICE_AFTER_BACKFILL_SQL),
    "publish_readings_to_topic": (B.publish_readings_to_topic, B.PUBLISH_READINGS_TO_TOPIC_SQL),
    "replay_table_to_topic": (B.replay_table_to_topic, B.REPLAY_TABLE_TO_TOPIC_SQL),
    "delivery_totals": (D.delivery_totals, D.DELIVERY_TOTALS_SQL),
    "delivery_totals_per_device": (D.delivery_totals_per_device, D.DELIVERY_TOTALS_PER_DEVICE_SQL),
    "delivery_failures_by_error_type": (D.delivery_failures_by_error_type, D.DELIVERY_FAILURES_BY_ERROR_TYPE_SQL),
    "delivery_vs_topic_reconciliation": (D.delivery_vs_topic_reconciliation, D.DELIVERY_VS_TOPIC_RECONCILIATION_SQL),
}
TABLES = ("messages", "backfill_readings", "store_cells", "send_outcomes")


def _norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.timestamp()
    return value


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((v is not None, repr(v)) for v in t))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, tables_root):
    path = f"{tables_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    path, con = tables
    job, sql = CASES[name]
    df = job(spark, path)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    want = _sorted(result.fetchall())
    assert names == df.columns
    got = _sorted(tuple(r) for r in df.collect())
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", ["ingest_topic_batch", "max_temperature_per_device", "readings_per_device",
                                  "max_temperature_per_device_on_day", "import_store_cells",
                                  "upsert_backfill_into_table", "delivery_vs_topic_reconciliation"])
def test_key_jobs_match_sql_at_bench_scale(spark, tables_root, name):
    path = f"{tables_root}/sf0.1"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    job, sql = CASES[name]
    want = _sorted(con.execute(sql).fetchall())
    got = _sorted(tuple(r) for r in job(spark, path).collect())
    assert got == want
