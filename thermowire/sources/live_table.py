"""A reading table that is compacted while ingest and reads go on.

Every write adds a part: a folder of its own with stored and rejected rows.
A compaction writes the winning rows of all finished parts into a new part
and then, in one step, a version that names the parts it replaces.  Reads
take the finished parts that the newest version does not replace.  So a
compaction that stops halfway changes no read, and rows written meanwhile
are never lost.  Rows keep their write order: a late record that is older
than the compacted row of its id still loses.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermowire.operators.ingest import ORDER_COLUMNS, resolve_stored
from thermowire.operators.resolve import latest_per_key
from thermowire.schema import TABLE_COLUMNS
from thermowire.sources.ingest_target import QUARANTINE_SCHEMA, IngestTarget, with_write_key, write_checked
from thermowire.sources.table import STORED_SCHEMA
from thermowire.sources.workspace import file_system, matching_names

_ROWS = T.StructType([*STORED_SCHEMA.fields, T.StructField("topic", T.StringType()), T.StructField("reason", T.StringType()),
                      T.StructField("status", T.StringType())])
_COMPACTED = "compacted-"


@dataclass
class LiveTable:
    """The table at ``root``, for :func:`~thermowire.streaming.ingest.ingest_stream`, readers and one compactor at a time."""

    root: str
    zone: str = "UTC"
    _made: set[str] = field(default_factory=set, repr=False)

    def check_zone(self, spark: SparkSession) -> None:
        IngestTarget(self.root, self.zone).check_zone(spark)

    def part(self, prefix: str = "") -> IngestTarget:
        """A new part to write to; readers see it once it is finished."""
        name = prefix + uuid.uuid4().hex
        self._made.add(name)
        return IngestTarget(f"{self.root}/part={name}", self.zone)

    def _finished(self, spark: SparkSession) -> set[str]:
        return {name.removeprefix("part=") for name in matching_names(spark, f"{self.root}/part=*/_SUCCESS", 1)}

    def _newest_version(self, spark: SparkSession) -> tuple[int, str | None, set[str]]:
        """Number of the newest version, its compacted part and the parts that it replaces."""
        numbers = [int(name) for name in matching_names(spark, f"{self.root}/_versions/*/_SUCCESS", 1)]
        if not numbers:
            return -1, None, set()
        listed = spark.read.schema("part string, replaced boolean").parquet(f"{self.root}/_versions/{max(numbers)}").collect()
        [compacted] = [row["part"] for row in listed if not row["replaced"]]
        return max(numbers), compacted, {row["part"] for row in listed if row["replaced"]}

    def valid_parts(self, spark: SparkSession) -> list[str]:
        """The parts that make up the table now."""
        _, compacted, replaced = self._newest_version(spark)
        return sorted(name for name in self._finished(spark) - replaced if name == compacted or not name.startswith(_COMPACTED))

    def _rows(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], _ROWS)
        return spark.read.schema(_ROWS).option("basePath", self.root).parquet(*[f"{self.root}/part={name}" for name in parts])

    def stored(self, spark: SparkSession) -> DataFrame:
        """Every physical row of the table, repeated and overwritten ones included."""
        return self._rows(spark, self.valid_parts(spark)).where("status = 'stored'").select(*STORED_SCHEMA.fieldNames())

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as SQL users see it, one row per id, with ``epoch_seconds``."""
        return resolve_stored(self.stored(spark)).select(*TABLE_COLUMNS, "epoch_seconds")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Rejected records, each once, with their reason."""
        rejected = self._rows(spark, self.valid_parts(spark)).where("status = 'rejected'")
        return rejected.select(*QUARANTINE_SCHEMA.fieldNames()).dropDuplicates(["topic", "partition", "offset"])

    def compact(self, spark: SparkSession) -> None:
        """Replace all finished parts by one that holds each id, and each rejected record, once."""
        number, compacted, replaced = self._newest_version(spark)
        parts = self.valid_parts(spark)
        if parts in ([], [compacted]):
            return
        fresh = self.part(_COMPACTED)
        # An id stands for one device and time, so all its rows meet in one slice, where the winner is picked and written.
        order = ["status", "day", "deviceId", "time", "_key"]
        slices = with_write_key(self._rows(spark, parts)).repartitionByRange(*order)
        write_checked(latest_per_key(slices, order, ORDER_COLUMNS).drop("_key"), fresh, None, "quarantine", None, True)
        gone = [name for name in self._finished(spark) if name in replaced] + parts
        listed = [(fresh.root.rpartition("part=")[2], False), *[(name, True) for name in gone]]
        spark.createDataFrame(listed, "part string, replaced boolean").coalesce(1).write.parquet(f"{self.root}/_versions/{number + 1}")

    def remove_replaced(self, spark: SparkSession) -> list[str]:
        """Delete the replaced parts that this object wrote; returns those that others wrote, for their owners to delete.

        For a moment when no read is under way that began before the last compaction.
        """
        replaced = self._newest_version(spark)[2] & self._finished(spark)
        for name in sorted(replaced & self._made):
            place, files = file_system(spark, f"{self.root}/part={name}")
            files.delete(place, True)
        return sorted(replaced - self._made)
