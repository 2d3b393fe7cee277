"""Jobs over the producer's delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermowire.operators import delivery
from thermowire.operators.backfill import backfill_stored_rows
from thermowire.operators.ingest import accepted_readings
from thermowire.plans import backfill_jobs, ingest_jobs, inputs
from thermowire.plans.ingest_jobs import readings


def delivery_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send attempts, successes and failures over the whole log."""
    return delivery.delivery_totals(inputs.send_outcomes(spark, tables_dir))


def delivery_totals_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send attempts, successes and failures per device."""
    return delivery.delivery_totals_per_device(inputs.send_outcomes(spark, tables_dir))


def delivery_failures_by_error_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed sends counted by the class of error reported."""
    return delivery.failures_by_error_type(inputs.send_outcomes(spark, tables_dir))


def delivery_vs_topic_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: readings reported delivered against readings stored from the topic."""
    return delivery.delivered_vs_stored(inputs.send_outcomes(spark, tables_dir), readings(spark, tables_dir))


def lost_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose sends all failed and that never reached the table, and whether the backfill can restore them."""
    return delivery.lost_readings(
        inputs.send_outcomes(spark, tables_dir), accepted_readings(inputs.messages(spark, tables_dir)),
        backfill_stored_rows(inputs.backfill(spark, tables_dir)))


# DuckDB statements of what the jobs above return, over views named after the input tables.
DELIVERY_TOTALS_SQL = """
SELECT count(*) AS attempted, count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE NOT ok) AS failed
FROM send_outcomes
"""
DELIVERY_TOTALS_PER_DEVICE_SQL = """
SELECT device_id, count(*) AS attempted, count(*) FILTER (WHERE ok) AS succeeded,
       count(*) FILTER (WHERE NOT ok) AS failed
FROM send_outcomes GROUP BY device_id
"""
DELIVERY_FAILURES_BY_ERROR_TYPE_SQL = """
SELECT regexp_replace(split_part(error, ':', 1), '^\\s+|\\s+$', '', 'g') AS error_type, count(*) AS n_failed
FROM send_outcomes WHERE ok = false GROUP BY 1
"""
DELIVERY_VS_TOPIC_RECONCILIATION_SQL = ingest_jobs.READINGS_SQL + """,
delivered AS (SELECT DISTINCT device_id AS deviceId, reading_time AS second FROM send_outcomes WHERE ok),
stored AS (SELECT DISTINCT deviceId, seconds AS second FROM readings),
both_sides AS (
  SELECT coalesce(d.deviceId, s.deviceId) AS deviceId, d.second IS NOT NULL AS in_d, s.second IS NOT NULL AS in_s
  FROM delivered d FULL OUTER JOIN stored s ON d.deviceId = s.deviceId AND d.second = s.second
)
SELECT deviceId, count(*) FILTER (WHERE in_d) AS n_delivered, count(*) FILTER (WHERE in_s) AS n_stored,
       count(*) FILTER (WHERE in_d AND NOT in_s) AS n_delivered_not_stored,
       count(*) FILTER (WHERE in_s AND NOT in_d) AS n_stored_not_delivered
FROM both_sides GROUP BY deviceId
"""
LOST_READINGS_SQL = backfill_jobs.TOPIC_AND_BACKFILL_SQL + """,
sends AS (
  SELECT device_id AS deviceId, reading_time, count(*) AS n_attempts, count(*) FILTER (WHERE ok) AS delivered,
         last(error ORDER BY attempted_at NULLS FIRST, attempt_id NULLS FIRST) AS last_error
  FROM send_outcomes GROUP BY device_id, reading_time
)
SELECT deviceId, reading_time, n_attempts, last_error,
       EXISTS (SELECT 1 FROM backfill_table b WHERE b.deviceId = s.deviceId AND b.seconds = s.reading_time) AS in_backfill
FROM sends s
WHERE delivered = 0 AND NOT EXISTS (SELECT 1 FROM readings r WHERE r.deviceId = s.deviceId AND r.seconds = s.reading_time)
"""
