"""One-pass ingest output: the reading table and its quarantine side by side.

Accepted and rejected records are written by the same job, partitioned by
``status`` (``stored`` or ``rejected``) and ``day``.  The stored rows form
the day-partitioned reading table under ``<root>/status=stored``; rejected
records land under ``<root>/status=rejected`` with their reason.  Parsing
happens once and nothing is cached between two writes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermowire.operators.ingest import STORED_COLUMNS, checked_messages
from thermowire.operators.keying import key_readings
from thermowire.operators.backfill import MERGED, backfill_stored_rows
from thermowire.operators.message_json import repaired_messages
from thermowire.operators.resolve import latest_per_key
from thermowire.schema import ARRIVAL_ORDER
from thermowire.sources.table import append_readings, read_stored
from thermowire.sources.workspace import path_exists

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("json", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
_META = "_table_meta"
_REPAIRED = "_repaired"
_POSITION = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class IngestTarget:
    """Where an ingest job writes; ``zone`` is fixed for the life of the table."""

    root: str
    zone: str = "UTC"

    @property
    def table(self) -> str:
        return f"{self.root}/status=stored"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/status=rejected"

    def part(self) -> IngestTarget:
        """Where the next batch goes: always here (a live table gives each batch a part of its own)."""
        return self

    def check_zone(self, spark: SparkSession) -> None:
        """Record the table's zone on first write; refuse writes in another zone later."""
        meta = f"{self.root}/{_META}"
        recorded = spark.read.parquet(meta).first() if path_exists(spark, meta) else None
        if recorded is None:
            spark.createDataFrame([(self.zone,)], "zone string").coalesce(1).write.mode("overwrite").parquet(meta)
        elif recorded["zone"] != self.zone:
            raise ValueError(f"table at {self.root} is keyed in zone {recorded['zone']}, not {self.zone}")


def checked_rows(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every record with ``status`` and ``reason``; stored-table columns filled for accepted ones."""
    checked = checked_messages(messages)
    keyed = key_readings(checked, zone)
    ok = F.col("reason").isNull()
    return keyed.select(
        *[c for c in STORED_COLUMNS if c not in ("day", "reading_no") + ARRIVAL_ORDER],
        *ARRIVAL_ORDER,
        F.lit(None).cast("long").alias("reading_no"),
        "topic",
        "reason",
        F.when(ok, F.lit("stored")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, F.col("day")).alias("day"),
    )


def with_write_key(rows: DataFrame) -> DataFrame:
    """Add ``_key``, of which one row is to be written: the id, or a rejected record's position in the topic.

    So every rejected record is kept, and they spread over the tasks.
    """
    position = F.concat_ws("/", "topic", "partition", "offset")
    return rows.withColumn("_key", F.when(F.col("status") == "stored", F.col("id")).otherwise(position))


def write_ingest(messages: DataFrame, target: IngestTarget, observation: Observation | None = None,
                 on_error: str = "quarantine") -> None:
    """Append topic records to ``target`` in one pass, each id once (see :func:`write_checked`).

    Of the records for one id, the last in arrival order is written.
    """
    keyed = with_write_key(checked_rows(messages, target.zone))
    write_checked(latest_per_key(keyed, ["day", "_key"], ARRIVAL_ORDER).drop("_key"), target, observation, on_error)


def merge_position(spark: SparkSession, target: IngestTarget, join: bool = False) -> tuple[dt.datetime, int]:
    """Time and number of a merge that comes after all that the table holds; ``join`` continues a merge that is the last write."""
    last = read_stored(spark, target.table).agg(F.max(F.struct(*ARRIVAL_ORDER)).alias("last")).select("last.*").first()
    merge_no = last["offset"] + (0 if join else 1) if last["partition"] == MERGED else 0
    return last["timestamp"].astimezone(dt.timezone.utc) if last["timestamp"] else dt.datetime.fromtimestamp(0, dt.timezone.utc), merge_no


def lasting_merge_position(spark: SparkSession, target: IngestTarget, name: str) -> tuple[dt.datetime, int]:
    """The place of the merge ``name`` in the table's order of writes, kept with the table from its first start on."""
    place = f"{target.root}/_merges/{name}"
    if not path_exists(spark, f"{place}/_SUCCESS"):
        written_at, merge_no = merge_position(spark, target, join=True)
        found = spark.createDataFrame([(written_at, merge_no)], "written_at timestamp, merge_no long")
        found.coalesce(1).write.mode("overwrite").parquet(place)
    row = spark.read.parquet(place).select(F.unix_micros("written_at").alias("micros"), "merge_no").first()
    return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=row["micros"]), row["merge_no"]


def merge_backfill_into(rows: DataFrame, target: IngestTarget) -> None:
    """Merge flat backfill readings into the table of ``target``, as the latest write so far.

    New ids insert and known ids are replaced; a topic record that is newer
    than all that the table holds now wins over the merge later on.  Rows
    are keyed in the table's zone.  Merging the same rows again changes nothing.
    """
    spark = rows.sparkSession
    target.check_zone(spark)
    append_readings(backfill_stored_rows(rows, target.zone, *merge_position(spark, target)), target.table)


def write_checked(rows: DataFrame, target: IngestTarget, observation: Observation | None = None,
                  on_error: str = "quarantine", written: Observation | None = None, placed: bool = False) -> None:
    """Append topic records to ``target`` in one pass: stored rows and quarantine.

    A rebalance on ``(status, day)`` before the write lets adaptive execution
    size the write tasks: small days are packed into few files, and a day
    holding a large share of the records is split over several tasks
    instead of landing in one.  Within a file rows are sorted by device and
    time, so Parquet's row-group statistics let a read for a few devices
    skip the rest of a day.

    With an ``observation``, the same pass also counts records read,
    accepted and rejected; ``written`` counts the stored rows that reach the
    writer.  ``on_error="fail"`` is the strict mode: the
    first rejected record fails the job with an error naming its field, and
    the aborted write leaves nothing behind.  ``placed`` rows already lie in
    the tasks that are to write them, sorted as above, and are not moved again.
    """
    if on_error == "fail":
        message = F.concat(F.lit("incomplete or malformed reading: field "), F.col("reason"),
                           F.lit(" is missing or invalid"))
        rows = rows.where(F.when(F.col("status") == "stored", F.lit(True)).otherwise(F.raise_error(message)))
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    if observation is not None:
        rows = rows.observe(
            observation,
            F.count(F.lit(1)).alias("n_read"),
            F.count_if(F.col("status") == "stored").alias("n_accepted"),
            F.count_if(F.col("status") == "rejected").alias("n_rejected"),
        )
    if not placed:
        rows = rows.hint("rebalance", "status", "day").sortWithinPartitions("status", "day", "deviceId", "epoch_seconds")
    if written is not None:
        rows = rows.observe(written, F.count_if(F.col("status") == "stored").alias("n_written"))
    rows.write.mode("append").partitionBy("status", "day").parquet(target.root)


def read_quarantine(spark: SparkSession, target: IngestTarget) -> DataFrame:
    """Rejected records, each once: ``topic, partition, offset, json, reason``.

    A batch replayed after a failure appends its records again, so records
    are de-duplicated on their position in the topic.  Repaired records
    (:func:`merge_repaired`) are no longer among them.
    """
    if path_exists(spark, target.root) and not path_exists(spark, target.quarantine):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    raw = spark.read.parquet(target.quarantine).select(*QUARANTINE_SCHEMA.fieldNames())
    return _unrepaired(spark, raw, target).dropDuplicates(_POSITION)


def _unrepaired(spark: SparkSession, rejected: DataFrame, target: IngestTarget) -> DataFrame:
    if not path_exists(spark, f"{target.root}/{_REPAIRED}"):
        return rejected
    return rejected.join(read_repaired(spark, target).select(*_POSITION), _POSITION, "left_anti")


def read_repaired(spark: SparkSession, target: IngestTarget) -> DataFrame:
    """Every record that was repaired, each once: the stored-table columns and ``topic``."""
    return spark.read.parquet(f"{target.root}/{_REPAIRED}").dropDuplicates(_POSITION)


def merge_repaired(spark: SparkSession, target: IngestTarget) -> None:
    """Undo what faults of quarantined records can be undone, and merge the readings into the table.

    A reading takes its record's place in the order of writes.  The raw text
    stored with it is the repaired one.  Records that still fail validation
    stay in quarantine.  A run that stops halfway leaves its records there
    too, and the next one merges them again, which changes nothing.
    """
    rejected = _unrepaired(spark, spark.read.parquet(target.quarantine).select(*_POSITION, "timestamp", "json"), target)
    repaired = checked_rows(repaired_messages(rejected.dropDuplicates(_POSITION)), target.zone).where("status = 'stored'")
    append_readings(repaired, target.table)
    repaired.select(*STORED_COLUMNS, "topic").write.mode("append").parquet(f"{target.root}/{_REPAIRED}")
