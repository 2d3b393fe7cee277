"""Sensor-telemetry ingestion and analytics on Spark.

Raw JSON temperature readings arrive on a topic (or as flat backfill rows).
``thermowire`` parses and validates them, keys each reading by device and
second, keeps one row per key (last write wins) in a day-partitioned table,
and answers per-device questions over that table.  Batch and streaming jobs
share the same DataFrame transforms.

Sub-packages:

* ``functions``  column expressions (time text, row keys, byte codecs, envelope JSON)
* ``operators``  DataFrame -> DataFrame transforms and aggregations
* ``sources``    topic and table readers and writers, sinks
* ``streaming``  Structured Streaming jobs
* ``plans``      the named jobs, each a function of ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
