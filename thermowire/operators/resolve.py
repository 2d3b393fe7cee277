"""Last write wins: one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, per key, the row greatest in ``order_by`` (the last write).

    A ``row_number`` window rather than ``dropDuplicates``: the winner is
    deterministic whatever the batch split.  Spark plans it with a partial
    group limit before the shuffle, so replays of one key collapse map-side.
    Partition the window on every key column the caller filters on (for
    example ``day`` before ``id``) so such filters still reach the scan.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")
