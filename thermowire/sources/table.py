"""The stored reading table: appended, day-partitioned Parquet, resolved on read.

A keyed store overwrites a row in place.  Parquet cannot, and no table
format with ``MERGE`` is assumed, so every write *appends* rows together
with their write order, and every read resolves one row per id (the last
write wins).  Appends are atomic per job, a replayed batch only adds
identical rows, and no day partition is ever rewritten in place.
:func:`compact_table` writes a resolved copy when replays and small files
pile up.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermowire.operators.cells import map_readings
from thermowire.operators.ingest import STORED_COLUMNS, resolve_stored
from thermowire.operators.keying import key_readings
from thermowire.schema import TABLE_COLUMNS
from thermowire.sources.workspace import path_exists

STORED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("json", T.StringType()),
        T.StructField("epoch_seconds", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reading_no", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)

VIEW_NAME = "temperatures"


def append_readings(stored: DataFrame, path: str) -> None:
    """Append stored rows to the table at ``path``, partitioned by ``day``.

    A rebalance on ``day`` lets adaptive execution pack each day into few
    files (rows such as backfills arrive in no order of time) and split a
    large day.  Rows are sorted by ``day``, device and time within each task,
    so a task writes each of its day partitions through one open file at a
    time and row-group statistics on ``deviceId`` can skip data for other
    devices.
    """
    (
        stored.select(*STORED_COLUMNS)
        .hint("rebalance", "day")
        .sortWithinPartitions("day", "deviceId", "epoch_seconds")
        .write.mode("append")
        .partitionBy("day")
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Every physical row of the table, replays and overwritten rows included.

    The table's folder appears with its first row.  So it is empty if only
    the folder around it exists; a path that leads nowhere is an error.
    """
    around = path.rstrip("/").rpartition("/")[0]
    if not path_exists(spark, path) and path_exists(spark, around):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).option("basePath", path).parquet(path)


def read_mapped_table(spark: SparkSession, path: str, resolve: bool = True, mapping: str | None = None,
                      columns: str | None = None) -> DataFrame:
    """The table as SQL users see it: one row per id, columns in the store's mapping order.

    Columns: ``id, deviceId, temperature, longitude, latitude, time, json,
    day`` plus ``epoch_seconds``.  A filter on ``day`` prunes partitions.
    Resolving the last write per id costs a shuffle on ``(day, id)``; a
    snapshot written by :func:`compact_table` already holds one row per id
    and is read with ``resolve=False``, shuffle-free.  With ``mapping`` and
    ``columns``, the caller names the cells and columns to see instead (see
    :func:`thermowire.operators.cells.parse_mapping`).
    """
    stored = read_stored(spark, path)
    if resolve:
        stored = resolve_stored(stored)
    if mapping is not None:
        return map_readings(stored, mapping, columns or "")
    return stored.select(*TABLE_COLUMNS, "epoch_seconds")


def register_view(spark: SparkSession, path: str, name: str = VIEW_NAME) -> DataFrame:
    """Register the resolved table as the temp view ``name`` (default ``temperatures``)."""
    view = read_mapped_table(spark, path).select(*TABLE_COLUMNS)
    view.createOrReplaceTempView(name)
    return spark.table(name)


def look_up(spark: SparkSession, path: str, keys: Sequence[tuple[str, int]], zone: str = "UTC") -> DataFrame:
    """The table's rows for some ``keys``: pairs of device id and epoch seconds.

    Reads the days of the keys only, and there only row groups that can hold
    a key: by their range of devices and times, and by the Bloom filters on
    ``id`` that :func:`compact_table` writes.  A key that is listed twice
    gives one row, an unknown one none.  For up to some thousand keys; join a
    larger list to :func:`read_mapped_table` instead.
    """
    listed = spark.createDataFrame([(device, second) for device, second in keys], "deviceId string, time long")
    wanted = key_readings(listed, zone).where(F.col("id").isNotNull()).select("id", "day", "deviceId", "epoch_seconds").distinct().collect()
    # Spark turns a long IN list into a range, which says little about digests; so each key is a condition of its own.
    hit = [(F.col("id") == k["id"]) & (F.col("deviceId") == k["deviceId"]) & (F.col("epoch_seconds") == k["epoch_seconds"]) for k in wanted]
    while len(hit) > 1:
        hit = [reduce(or_, hit[i : i + 2]) for i in range(0, len(hit), 2)]
    days = F.col("day").isin(sorted({k["day"] for k in wanted}))
    found = read_stored(spark, path).where(days & hit[0] if hit else F.lit(False))
    return resolve_stored(found).select(*TABLE_COLUMNS)


def compact_table(spark: SparkSession, source: str, target: str, rows_per_file: int = 5_000_000) -> None:
    """Write the resolved table to a new location with exactly one physical row per id.

    The source is left unchanged.  Range partitioning on ``(day, deviceId,
    epoch_seconds)`` gives each task one contiguous slice of a day, so files
    are few and large, and a busy device is split between tasks by time.
    Files sorted by device and time make Parquet's min/max statistics skip
    row groups in reads for some devices or a time range, and Bloom filters
    on ``id`` those that do not hold a reading looked up by its id.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("compaction must write to a new location")
    out = resolve_stored(read_stored(spark, source))
    (
        out.repartitionByRange("day", "deviceId", "epoch_seconds")
        .sortWithinPartitions("day", "deviceId", "epoch_seconds")
        .select(*STORED_COLUMNS)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", rows_per_file)
        .option("parquet.bloom.filter.enabled#id", "true")
        .partitionBy("day")
        .parquet(target)
    )
