"""Validation of readings: which are complete enough to store, and why not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowire.functions import epoch_in_range
from thermowire.schema import LEAVES

REASONS = ("data",) + LEAVES


def rejection_reason(has_data: Column | None = None, leaves: Sequence[str] = LEAVES,
                     time: str | None = "time") -> Column:
    """Why a reading cannot be stored, or null when it can.

    ``'data'`` when no envelope with a ``data`` object parsed; otherwise the
    first null leaf in ``leaves`` order; otherwise the name of the ``time``
    column when its epoch seconds lie outside the years 0001 to 9999 (for
    example milliseconds).
    """
    reason = None
    if has_data is not None:
        reason = F.when(~has_data, F.lit("data"))
    for leaf in leaves:
        cond = F.col(leaf).isNull()
        reason = F.when(cond, F.lit(leaf)) if reason is None else reason.when(cond, F.lit(leaf))
    if time is not None:
        reason = reason.when(~epoch_in_range(F.col(time)), F.lit(time))
    return reason


def with_reason(df: DataFrame, has_data: str | None = "has_data") -> DataFrame:
    """Add ``reason`` (null for acceptable rows) to parsed readings."""
    flag = F.col(has_data) if has_data else None
    return df.withColumn("reason", rejection_reason(flag))


def require_complete(df: DataFrame, columns: Sequence[str] = LEAVES, on_error: str = "fail",
                     time: str | None = "time", has_data: str | None = None) -> DataFrame:
    """Let no incomplete row through.

    ``on_error="fail"`` stops the job on the first bad row with an error
    naming the field.  ``on_error="flag"`` keeps every row and adds a
    ``reason`` column instead, so a caller can route bad rows aside.
    """
    reason = rejection_reason(F.col(has_data) if has_data else None, columns, time)
    if on_error == "flag":
        return df.withColumn("reason", reason)
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'flag'")
    message = F.concat(F.lit("incomplete or malformed reading: field "), reason, F.lit(" is missing or invalid"))
    return df.where(F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message)))
