"""Named jobs: each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` holds the input tables as Parquet (``messages``,
``backfill_readings``, ``store_cells``, ``send_outcomes``).  Jobs that write
tables, quarantines or checkpoints do so in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
