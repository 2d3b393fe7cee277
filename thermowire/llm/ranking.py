"""Positions in a total order, without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermowire.llm.tables import stored
from thermowire.llm.text import small_enough


def numbered(df: DataFrame, order: Sequence[Column], name: str, within: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``position``: the place of each row from 0 on, in ``order`` or, with ``within``, in each group of those columns.

    The rows are sorted in ranges over the cluster and written once.  A range
    holds each group's rows in one run, so that a place follows from the
    sizes of the runs before it; a group of any size is split between tasks.
    ``df`` is read twice, so it should be a stored table.
    """
    keys = [*[F.asc_nulls_first(c) for c in within], *order]
    runs = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), name)
    runs = runs.withColumn("_range", F.shiftright("_at", 33))
    sizes = runs.groupBy("_range", *within).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("*", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")).drop("_size")
    shifts = small_enough(shifts).withColumnsRenamed({c: f"_of_{c}" for c in ("_range", *within)})
    same = [runs[c].eqNullSafe(shifts[f"_of_{c}"]) for c in ("_range", *within)]
    place = F.col("_at") - F.col("_first") + F.col("_before")
    return runs.join(shifts, same).select(*df.columns, place.alias("position"))
